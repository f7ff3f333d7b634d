-- Size, exposure and share of each overdue bucket.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_book
)
SELECT coalesce(['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band], 'Unknown') AS dpd_bucket,
    count(*) AS loan_count,
    sum(principal) / 100 AS total_exposure,
    round(1e1 * sum(dpd) / nullif(count(*), 0)) / 10 AS avg_dpd,
    round(1e3 * count(*) / nullif(sum(count(*)) OVER (), 0)) / 10 AS portfolio_share_pct,
    round(1e3 * sum(principal) / nullif(sum(sum(principal)) OVER (), 0)) / 10 AS exposure_share_pct,
    min(dpd) AS min_dpd,
    max(dpd) AS max_dpd
FROM loans
GROUP BY band
ORDER BY band NULLS LAST
