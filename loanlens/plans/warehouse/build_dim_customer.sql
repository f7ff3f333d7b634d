-- One row per customer, with the details on their lowest loan id.
SELECT customer_id, customer_name, age, gender, city
FROM loan_staging
WHERE customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY loan_id NULLS FIRST, customer_name NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, city NULLS FIRST
)
