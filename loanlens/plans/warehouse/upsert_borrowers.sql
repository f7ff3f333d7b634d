-- The customer dimension after merging the extract's details.
WITH incoming AS (
    SELECT customer_id, customer_name, age, gender, city
    FROM loan_staging
    WHERE loan_id IS NOT NULL AND age IS NOT NULL
        AND length(customer_id) <= 20 AND length(customer_name) <= 100 AND length(gender) <= 10 AND length(city) <= 50
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loan_id, customer_name, age, gender, city) = 1
)
SELECT incoming.*,
    CASE WHEN stored.customer_id IS NULL THEN 'inserted' WHEN stored = incoming THEN 'unchanged' ELSE 'updated' END
        AS change_type
FROM incoming LEFT JOIN borrowers stored ON stored.customer_id = incoming.customer_id
UNION ALL
SELECT *, 'kept' FROM borrowers ANTI JOIN incoming USING (customer_id)
