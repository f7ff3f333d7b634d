-- The size of the extract and of each table that an uncleaned load would give.
SELECT 'loan_staging' AS table_name, count(*) AS row_count FROM loan_staging
UNION ALL SELECT 'fact_loan_payments', count(*) FROM loan_staging JOIN loan_products USING (product_type)
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM loan_staging
UNION ALL SELECT 'dim_product', count(*) FROM loan_products
UNION ALL SELECT 'dim_branch', count(*) FROM branches
UNION ALL SELECT 'dim_date', DATE '2025-01-01' - DATE '2022-01-01'
