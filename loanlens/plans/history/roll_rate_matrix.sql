-- The share of moves from each bucket to each bucket.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
)
SELECT ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][prior_band] AS from_bucket,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS to_bucket,
    count(*) AS loan_count,
    round(1e3 * count(*) / nullif(sum(count(*)) OVER (PARTITION BY prior_band), 0)) / 10 AS transition_pct
FROM (SELECT band, lag(band) OVER (PARTITION BY loan_id ORDER BY month_no) AS prior_band FROM observations)
WHERE prior_band IS NOT NULL
GROUP BY prior_band, band
ORDER BY from_bucket, to_bucket NULLS FIRST
