-- Exposure at risk of each efficiency quartile of branches, against the best quartile.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, if(dpd > 0, principal, 0) AS at_risk FROM loan_book
),
quartiles AS (
    SELECT branch_id, ntile(4) OVER (ORDER BY count(*) FILTER (amount_paid > 0) / count(*) DESC, branch_id) AS quartile
    FROM loans JOIN branches USING (branch_id)
    GROUP BY branch_id
)
SELECT quartile::INT AS quartile,
    count(DISTINCT branch_id) AS branch_count,
    count(*) AS total_loans,
    round(1e4 * count(*) FILTER (amount_paid > 0) / nullif(total_loans, 0)) / 100 AS collection_efficiency_pct,
    round(1e4 * sum(at_risk) / nullif(sum(principal), 0)) / 100 AS exposure_at_risk_pct,
    round(100 * sum(at_risk) * nullif(first(sum(principal)) OVER best, 0)
        / nullif(sum(principal) * first(sum(at_risk)) OVER best, 0)) / 100 AS risk_vs_best
FROM loans JOIN quartiles USING (branch_id)
GROUP BY quartile
WINDOW best AS (ORDER BY quartile)
ORDER BY quartile
