-- Every loan's latest standing.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
)
SELECT loan_id, year_month, record_id, branch_id, agent_id, loan_amount, dpd,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS dpd_bucket, loan_status
FROM observations
QUALIFY month_no = max(month_no) OVER (PARTITION BY loan_id)
