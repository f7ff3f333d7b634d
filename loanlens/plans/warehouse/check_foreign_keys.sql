-- Staged rows and values that point to a customer, product, branch or day which the warehouse lacks.
WITH keys (column_name, key_value, is_known) AS (
    SELECT 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM borrowers) FROM loan_staging
    UNION ALL
    SELECT 'product_type', product_type, product_type IN (SELECT product_type FROM loan_products) FROM loan_staging
    UNION ALL
    SELECT 'branch_id', branch_id, branch_id IN (SELECT branch_id FROM branches) FROM loan_staging
    UNION ALL
    SELECT 'due_date', due_date::VARCHAR, year(due_date) BETWEEN 2022 AND 2024 FROM loan_staging
    UNION ALL
    SELECT 'disbursement_date', disbursement_date::VARCHAR, year(disbursement_date) BETWEEN 2022 AND 2024
    FROM loan_staging
),
checked AS (
    SELECT unnest(['customer_id', 'product_type', 'branch_id', 'due_date', 'disbursement_date']) AS column_name
)
SELECT column_name,
    count(key_value) AS rows_checked,
    count(key_value) FILTER (NOT is_known) AS orphan_rows,
    count(DISTINCT key_value) FILTER (NOT is_known) AS orphan_values,
    orphan_rows = 0 AS passed
FROM checked LEFT JOIN keys USING (column_name)
GROUP BY column_name
