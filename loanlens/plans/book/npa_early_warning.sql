-- The worklist of loans one bucket away from non-performing.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT loan_id, customer_name, city, product_type, risk_category, branch_name, region, agent_name,
    round(principal / 100) AS loan_amount,
    round(billed / 100) AS emi_amount,
    dpd,
    90 - dpd AS days_to_npa,
    CASE WHEN dpd >= 85 THEN 'CRITICAL' WHEN dpd >= 75 THEN 'HIGH' WHEN dpd >= 65 THEN 'MEDIUM' ELSE 'WATCH' END
        AS urgency_tier,
    round(principal * 6 / 1000) AS potential_loss_if_npa,
    loan_status
FROM loans JOIN borrowers USING (customer_id) JOIN loan_products USING (product_id) JOIN branches USING (branch_id)
WHERE dpd BETWEEN 61 AND 90
ORDER BY days_to_npa, loan_id
