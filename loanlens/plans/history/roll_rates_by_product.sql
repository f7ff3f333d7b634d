-- Each product's month-on-month roll rates, by count and by exposure.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band,
        coalesce(round(loan_amount * 100), 0) AS principal
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
aged AS (
    SELECT * FROM observations WHERE dpd >= 0
),
transitions AS (
    SELECT earlier.*, later.band AS to_band, later.year_month AS to_month
    FROM aged earlier JOIN aged later ON later.loan_id = earlier.loan_id AND later.month_no = earlier.month_no + 1
)
SELECT product_type, to_month AS year_month,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS from_bucket,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][to_band] AS to_bucket,
    count(*) AS loan_count,
    sum(principal) / 100 AS exposure,
    round(1e3 * count(*) / nullif(sum(count(*)) OVER origin, 0)) / 10 AS count_pct,
    round(1e3 * sum(principal) / nullif(sum(sum(principal)) OVER origin, 0)) / 10 AS exposure_pct
FROM transitions JOIN loan_products USING (product_id)
GROUP BY product_type, to_month, band, to_band
WINDOW origin AS (PARTITION BY product_type, to_month, band)
