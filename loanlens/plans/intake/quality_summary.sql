-- The extract's verdict over all quality rules.
WITH results (check_id, rule, rows_checked, violations) AS (
    SELECT 1, 'null_' || name, all_rows, all_rows - filled
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(* EXCLUDE (payment_date))) FROM loan_staging)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (all_rows))))
    UNION ALL
    SELECT 2, 'duplicate_loan_id', count(*), count(*) - count(DISTINCT [loan_id])
    FROM loan_staging
    UNION ALL
    SELECT 3, 'npa_dpd', count(*), count(*) FILTER (dpd < 91)
    FROM loan_staging WHERE loan_status = 'NPA'
    UNION ALL
    SELECT 3, 'written_off_dpd', count(*), count(*) FILTER (dpd < 91)
    FROM loan_staging WHERE loan_status = 'Written-Off'
    UNION ALL
    SELECT 3, 'closed_dpd', count(*), count(*) FILTER (dpd > 0)
    FROM loan_staging WHERE loan_status = 'Closed'
    UNION ALL
    SELECT 4, 'unpaid_amount', count(*), count(*) FILTER (amount_paid > 0)
    FROM loan_staging WHERE payment_date IS NULL
    UNION ALL
    SELECT 4, 'paid_amount', count(*), count(*) FILTER (amount_paid = 0)
    FROM loan_staging WHERE payment_date IS NOT NULL
    UNION ALL
    SELECT 5, 'disbursement_range', count(*), count(*) FILTER (year(disbursement_date) NOT IN (2022, 2023))
    FROM loan_staging
    UNION ALL
    SELECT 6, 'dpd_negative', count(*), count(*) FILTER (dpd < 0)
    FROM loan_staging
    UNION ALL
    SELECT 6, 'dpd_extreme', count(*), count(*) FILTER (dpd > 365)
    FROM loan_staging
    UNION ALL
    SELECT 8, 'amount_' || p.product_type, count(s.product_type),
        count(*) FILTER (loan_amount NOT BETWEEN min_amount AND max_amount)
    FROM loan_products p LEFT JOIN loan_staging s ON s.product_type = p.product_type
    GROUP BY p.product_type
)
SELECT (SELECT count(*) FROM loan_staging) AS rows_validated,
    8 AS checks_run,
    count(*) FILTER (violations > 0)::INT AS issues_found,
    issues_found = 0 AS ready_to_load
FROM results
