-- One readable row per loan.
WITH calendar AS (
    SELECT range::DATE AS full_date, strftime(range, '%Y%m%d')::INT AS date_id
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
)
SELECT loan_id, customer_name, city, product_type, risk_category, branch_name, region,
    monthname(full_date) AS month_name, year(full_date)::INT AS year, loan_amount, dpd, loan_status
FROM loan_book JOIN calendar ON due_date_id = date_id
JOIN borrowers USING (customer_id) JOIN loan_products USING (product_id) JOIN branches USING (branch_id)
