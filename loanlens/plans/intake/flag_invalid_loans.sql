-- The rows that break a quality rule, with a flag for each kind of rule.
WITH flags AS (
    SELECT loan_id, customer_id,
        loan_id IS NULL OR customer_id IS NULL OR customer_name IS NULL OR age IS NULL OR gender IS NULL OR
            city IS NULL OR product_type IS NULL OR loan_amount IS NULL OR interest_rate IS NULL OR
            tenure_months IS NULL OR disbursement_date IS NULL OR due_date IS NULL OR emi_amount IS NULL OR
            amount_paid IS NULL OR dpd IS NULL OR branch_id IS NULL OR branch_name IS NULL OR agent_id IS NULL OR
            agent_name IS NULL OR loan_status IS NULL AS has_null,
        count(*) OVER (PARTITION BY loan_id) > 1 AS repeated_id,
        (loan_status IN ('NPA', 'Written-Off') AND dpd < 91 OR loan_status = 'Closed' AND dpd > 0) IS TRUE
            AS bad_status,
        if(payment_date IS NULL, amount_paid > 0, amount_paid = 0) IS TRUE AS bad_payment,
        (year(disbursement_date) NOT IN (2022, 2023)) IS TRUE AS bad_date,
        (dpd NOT BETWEEN 0 AND 365) IS TRUE AS bad_dpd,
        (loan_amount NOT BETWEEN min_amount AND max_amount) IS TRUE AS bad_amount
    FROM loan_staging LEFT JOIN loan_products USING (product_type)
)
SELECT * FROM flags
WHERE has_null OR repeated_id OR bad_status OR bad_payment OR bad_date OR bad_dpd OR bad_amount
