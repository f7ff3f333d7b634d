-- Key, required-value and length violations of an uncleaned load.
WITH fact AS (
    SELECT loan_id, customer_id, product_id, branch_id,
        strftime(due_date, '%Y%m%d')::INT AS due_date_id,
        strftime(disbursement_date, '%Y%m%d')::INT AS disbursement_date_id,
        loan_amount, emi_amount, amount_paid, dpd, loan_status, agent_id, agent_name
    FROM loan_staging JOIN loan_products USING (product_type)
),
customers AS (
    SELECT customer_id, customer_name, age, gender, city
    FROM loan_staging
    WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loan_id NULLS FIRST, customer_name NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, city NULLS FIRST
    )
),
widths (column_name, width) AS (
    VALUES ('loan_id', 20), ('customer_id', 20), ('agent_id', 20), ('loan_status', 20), ('branch_id', 10),
        ('gender', 10), ('city', 50), ('customer_name', 100), ('agent_name', 100)
),
table_columns AS (
    SELECT 'fact_loan_payments' AS table_name, *
    FROM (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM fact) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer', *
    FROM (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM customers) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, 'not_null' AS constraint_type, len(cells) AS rows_checked,
    len([v FOR v IN cells IF v IS NULL]) AS violations
FROM table_columns
UNION ALL
SELECT table_name, column_name, 'max_length', len(cells), len([v FOR v IN cells IF length(v) > width])
FROM table_columns JOIN widths USING (column_name)
UNION ALL
SELECT table_name, column_name, 'primary_key', len(cells),
    len([v FOR v IN cells IF v IS NOT NULL]) - len(list_distinct(cells))
FROM table_columns
WHERE column_name = if(table_name = 'dim_customer', 'customer_id', 'loan_id')
