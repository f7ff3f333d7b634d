-- One alert per record that reports a loan one bucket from non-performing.
SELECT DISTINCT record_id, loan_id, make_timestamp(epoch_us(recorded_at)) AS recorded_at,
    customer_name, branch_name, agent_id, dpd,
    90 - dpd AS days_to_npa,
    CASE WHEN dpd >= 85 THEN 'CRITICAL' WHEN dpd >= 75 THEN 'HIGH' WHEN dpd >= 65 THEN 'MEDIUM' ELSE 'WATCH' END
        AS urgency_tier,
    round(round(loan_amount * 100) * 6 / 1000) AS potential_loss_if_npa
FROM loan_history LEFT JOIN borrowers USING (customer_id) LEFT JOIN branches USING (branch_id)
WHERE dpd BETWEEN 61 AND 90
