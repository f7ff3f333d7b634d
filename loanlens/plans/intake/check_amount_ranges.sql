-- Each product's loan amounts against its allowed range.
SELECT p.product_type,
    count(s.product_type) AS loan_count,
    min(loan_amount) AS smallest_loan,
    max(loan_amount) AS largest_loan,
    count(*) FILTER (loan_amount NOT BETWEEN min_amount AND max_amount) AS violations,
    violations = 0 AS passed
FROM loan_products p LEFT JOIN loan_staging s ON s.product_type = p.product_type
GROUP BY p.product_type
