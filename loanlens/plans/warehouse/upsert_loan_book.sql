-- The loan book after merging the extract's loadable loans.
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
),
incoming AS (
    SELECT loan_id, customer_id, product_id, branch_id,
        strftime(due_date, '%Y%m%d')::INT AS due_date_id,
        strftime(disbursement_date, '%Y%m%d')::INT AS disbursement_date_id,
        loan_amount, emi_amount, amount_paid, dpd, loan_status, agent_id, agent_name
    FROM loaded JOIN loan_products USING (product_type)
)
SELECT incoming.*,
    CASE WHEN stored.loan_id IS NULL THEN 'inserted' WHEN stored = incoming THEN 'unchanged' ELSE 'updated' END
        AS change_type
FROM incoming LEFT JOIN loan_book stored ON stored.loan_id = incoming.loan_id
UNION ALL
SELECT *, 'kept' FROM loan_book ANTI JOIN incoming USING (loan_id)
