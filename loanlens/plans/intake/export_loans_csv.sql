-- The extract as it reads back from CSV, where empty text cannot be told from null.
SELECT
    nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id,
    nullif(customer_name, '') AS customer_name, age, nullif(gender, '') AS gender, nullif(city, '') AS city,
    nullif(product_type, '') AS product_type, loan_amount, interest_rate, tenure_months, disbursement_date,
    due_date, payment_date, emi_amount, amount_paid, dpd, nullif(branch_id, '') AS branch_id,
    nullif(branch_name, '') AS branch_name, nullif(agent_id, '') AS agent_id,
    nullif(agent_name, '') AS agent_name, nullif(loan_status, '') AS loan_status
FROM loan_staging
