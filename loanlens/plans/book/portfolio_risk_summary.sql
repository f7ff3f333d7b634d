-- Size, share and required action of each risk tier.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_book
)
SELECT ['1 - Current', '2 - SMA-0 Watch', '3 - SMA-1 Stressed', '4 - SMA-2 Critical', '5 - NPA Loss Asset'][band]
        AS risk_tier,
    count(*) AS loan_count,
    round(sum(principal) / 100) AS total_exposure,
    round(1e1 * sum(dpd) / nullif(count(*), 0)) / 10 AS avg_dpd,
    round(1e3 * count(*) / nullif(sum(count(*)) OVER (), 0)) / 10 AS portfolio_share_pct,
    round(1e3 * sum(principal) / nullif(sum(sum(principal)) OVER (), 0)) / 10 AS exposure_share_pct,
    ['No action needed', 'Soft reminder calls', 'Field collection visit',
     'URGENT - Legal notice + calls', 'Legal recovery / write-off'][band] AS action_required
FROM loans
GROUP BY band
ORDER BY band NULLS FIRST
