-- Bucket, risk tier, action and reporting periods of every loan.
WITH loans AS (
    SELECT *, CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band FROM loan_book
),
calendar AS (
    SELECT range::DATE AS full_date, strftime(range, '%Y%m%d')::INT AS date_id
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
)
SELECT loan_id,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS dpd_bucket,
    band AS bucket_rank,
    ['Standard', 'Watch', 'Stressed', 'Substandard', 'Loss Asset'][band] AS risk_level,
    ['1 - Current', '2 - SMA-0 Watch', '3 - SMA-1 Stressed', '4 - SMA-2 Critical', '5 - NPA Loss Asset'][band]
        AS risk_tier,
    ['No action needed', 'Soft reminder calls', 'Field collection visit',
     'URGENT - Legal notice + calls', 'Legal recovery / write-off'][band] AS action_required,
    strftime(full_date, '%Y-%m') AS year_month,
    year(full_date) || '-Q' || quarter(full_date) AS year_quarter,
    date_id // 100 AS month_key
FROM loans LEFT JOIN calendar ON due_date_id = date_id
