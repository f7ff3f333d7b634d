-- The extract's loans of known products as fact rows.
SELECT loan_id, customer_id, product_id, branch_id,
    strftime(due_date, '%Y%m%d')::INT AS due_date_id,
    strftime(disbursement_date, '%Y%m%d')::INT AS disbursement_date_id,
    loan_amount, emi_amount, amount_paid, dpd, loan_status, agent_id, agent_name
FROM loan_staging JOIN loan_products USING (product_type)
