-- A gap-free monthly position for every loan.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
aged AS (
    SELECT * FROM observations WHERE dpd >= 0
),
months AS (
    SELECT loan_id, unnest(range(min(month_no), max(month_no) + 1)) AS position_no FROM aged GROUP BY loan_id
)
SELECT months.loan_id, printf('%04d-%02d', (position_no - 1) // 12, (position_no - 1) % 12 + 1) AS year_month,
    dpd, ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS dpd_bucket, loan_amount, loan_status, branch_id,
    (position_no - month_no)::INT AS months_stale
FROM months ASOF JOIN aged ON months.loan_id = aged.loan_id AND position_no >= month_no
