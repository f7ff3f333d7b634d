-- Statuses that the days past due contradict.
WITH results (check_id, rule, rows_checked, violations) AS (
    SELECT 3, 'npa_dpd', count(*), count(*) FILTER (dpd < 91)
    FROM loan_staging WHERE loan_status = 'NPA'
    UNION ALL
    SELECT 3, 'written_off_dpd', count(*), count(*) FILTER (dpd < 91)
    FROM loan_staging WHERE loan_status = 'Written-Off'
    UNION ALL
    SELECT 3, 'closed_dpd', count(*), count(*) FILTER (dpd > 0)
    FROM loan_staging WHERE loan_status = 'Closed'
)
SELECT *, violations = 0 AS passed FROM results
