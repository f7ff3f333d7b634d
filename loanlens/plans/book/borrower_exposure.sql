-- Each borrower's totals and worst loan.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_book
)
SELECT customer_id, customer_name, city,
    count(*) AS loan_count,
    count(DISTINCT product_id) AS product_count,
    sum(principal) / 100 AS total_exposure,
    sum(if(dpd > 0, principal, 0)) / 100 AS overdue_exposure,
    max(dpd) AS worst_dpd,
    first(loan_id ORDER BY dpd DESC, loan_amount DESC, loan_id) AS worst_loan_id,
    coalesce(['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][max(band)], 'Unknown') AS worst_bucket
FROM loans LEFT JOIN borrowers USING (customer_id)
GROUP BY customer_id, customer_name, city
