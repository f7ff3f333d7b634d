-- Loans and exposure by product and overdue bucket.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_book
)
SELECT product_type,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS dpd_bucket,
    count(*) AS loan_count,
    round(sum(principal) / 100) AS total_exposure
FROM loans JOIN loan_products USING (product_id)
GROUP BY product_type, band
ORDER BY product_type, band NULLS FIRST
