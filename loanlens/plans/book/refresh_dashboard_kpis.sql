-- The eight headline measures for every slice by branch and product.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT ['branch_product', 'branch', 'product', 'total'][grouping(b.branch_id, p.product_type) + 1] AS slice_level,
    coalesce(b.branch_id, 'ALL') AS branch_id,
    coalesce(p.product_type, 'ALL') AS product_type,
    count(*) AS loan_count,
    round(1e4 * sum(if(dpd > 0, principal, 0)) / nullif(sum(principal), 0)) / 100 AS par_pct,
    round(1e4 * count(*) FILTER (dpd >= 91) / nullif(count(*), 0)) / 100 AS npa_rate_pct,
    coalesce(sum(if(dpd >= 91, principal, 0)), 0) / 100 AS npa_value,
    round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS collection_rate_pct,
    round(1e4 * sum(paid) / nullif(sum(if(dpd > 0, principal, 0)), 0)) / 100 AS recovery_rate_pct,
    round(1e4 * count(*) FILTER (dpd > 0) / nullif(count(*), 0)) / 100 AS delinquency_rate_pct,
    coalesce(sum(if(dpd BETWEEN 61 AND 90, principal, 0)), 0) / 100 AS sma2_exposure,
    round(1e1 * sum(if(dpd > 0, dpd, 0)) / nullif(count(*) FILTER (dpd > 0), 0)) / 10 AS avg_delinquent_dpd
FROM loans JOIN branches b USING (branch_id) JOIN loan_products p USING (product_id)
GROUP BY CUBE (b.branch_id, p.product_type)
HAVING count(*) > 0
