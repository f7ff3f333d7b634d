-- The extract's mix of buckets beside the expected mix.
WITH buckets (band, dpd_bucket, target) AS (
    VALUES (1, 'Current', 55), (2, 'SMA-0', 20), (3, 'SMA-1', 12), (4, 'SMA-2', 8), (5, 'NPA', 5)
)
SELECT dpd_bucket,
    count(dpd) AS loan_count,
    round(1e3 * count(dpd) / nullif((SELECT count(*) FROM loan_staging), 0)) / 10 AS actual_pct,
    target::DOUBLE AS target_pct
FROM buckets LEFT JOIN loan_staging ON band = CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END
GROUP BY dpd_bucket, band, target
ORDER BY band
