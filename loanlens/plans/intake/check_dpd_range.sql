-- Implausible days past due.
WITH results (check_id, rule, rows_checked, violations) AS (
    SELECT 6, 'dpd_negative', count(*), count(*) FILTER (dpd < 0)
    FROM loan_staging
    UNION ALL
    SELECT 6, 'dpd_extreme', count(*), count(*) FILTER (dpd > 365)
    FROM loan_staging
)
SELECT *, violations = 0 AS passed FROM results
