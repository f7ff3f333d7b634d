-- The row counts of a warehouse rebuilt from the extract.
WITH valid AS (
    SELECT DISTINCT * FROM loan_staging
    WHERE length(loan_id) <= 20 AND length(customer_id) <= 20 AND length(agent_id) <= 20 AND length(loan_status) <= 20
        AND length(gender) <= 10 AND length(city) <= 50 AND length(customer_name) <= 100 AND length(agent_name) <= 100
        AND loan_amount + emi_amount + amount_paid + age + dpd IS NOT NULL
        AND product_type IN (SELECT product_type FROM loan_products) AND branch_id IN (SELECT branch_id FROM branches)
        AND year(disbursement_date) BETWEEN 2022 AND 2024 AND year(due_date) BETWEEN 2022 AND 2024
),
loaded AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY loan_id) = 1
)
SELECT 'loan_staging' AS table_name, count(*) AS row_count FROM loan_staging
UNION ALL SELECT 'fact_loan_payments', count(*) FROM loaded
UNION ALL SELECT 'rejected_loans', (SELECT count(*) FROM loan_staging) - count(*) FROM loaded
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM loaded
UNION ALL SELECT 'dim_product', count(*) FROM loan_products
UNION ALL SELECT 'dim_branch', count(*) FROM branches
UNION ALL SELECT 'dim_date', DATE '2025-01-01' - DATE '2022-01-01'
