-- Non-performing loans by branch name and product.
SELECT branch_name, region, product_type,
    count(*) AS npa_loan_count,
    round(sum(round(loan_amount * 100)) / 100) AS npa_exposure,
    round(sum(dpd) / count(*)) AS avg_dpd_in_npa
FROM loan_book JOIN branches USING (branch_id) JOIN loan_products USING (product_id)
WHERE dpd >= 91
GROUP BY ALL
ORDER BY npa_exposure DESC, branch_name, region, product_type
