-- Exposure and potential loss of SMA-2 loans per product.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal FROM loan_book WHERE dpd BETWEEN 61 AND 90
)
SELECT product_type, risk_category,
    count(*) AS sma2_loan_count,
    round(sum(principal) / 100) AS sma2_exposure,
    round(1e1 * sum(dpd) / nullif(count(*), 0)) / 10 AS avg_dpd,
    round(1e1 * sum(90 - dpd) / nullif(count(*), 0)) / 10 AS avg_days_to_npa,
    count(*) FILTER (dpd >= 85) AS critical_count,
    round(sum(principal) * 6 / 1000) AS potential_loss_exposure
FROM loans JOIN loan_products USING (product_id)
GROUP BY product_type, risk_category
ORDER BY sma2_exposure DESC, product_type, risk_category
