-- Payments without a date, and dates without a payment.
WITH results (check_id, rule, rows_checked, violations) AS (
    SELECT 4, 'unpaid_amount', count(*), count(*) FILTER (amount_paid > 0)
    FROM loan_staging WHERE payment_date IS NULL
    UNION ALL
    SELECT 4, 'paid_amount', count(*), count(*) FILTER (amount_paid = 0)
    FROM loan_staging WHERE payment_date IS NOT NULL
)
SELECT *, violations = 0 AS passed FROM results
