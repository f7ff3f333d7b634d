-- Collection and delinquency by branch name and product.
SELECT branch_name, region, product_type,
    count(*) AS total_loans,
    count(*) FILTER (amount_paid > 0) AS collected_loans,
    round(1e4 * collected_loans / nullif(total_loans, 0)) / 100 AS collection_efficiency_pct,
    round(1e4 * count(*) FILTER (dpd > 0) / nullif(total_loans, 0)) / 100 AS par_pct,
    count(*) FILTER (dpd >= 91) AS npa_count
FROM loan_book JOIN branches USING (branch_id) JOIN loan_products USING (product_id)
GROUP BY branch_name, region, product_type
ORDER BY branch_name, collection_efficiency_pct DESC, region, product_type
