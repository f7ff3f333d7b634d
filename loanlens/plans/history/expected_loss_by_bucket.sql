-- The open loans' potential loss, weighted by their bucket's chance of turning non-performing within twelve months.
WITH observations AS (
    SELECT *, year(due_date) * 12 + month(due_date) AS month_no FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
cases AS (
    SELECT (dpd + 59) // 30 AS band, EXISTS (
        FROM observations WHERE loan_id = o.loan_id AND month_no - o.month_no BETWEEN 1 AND 12 AND dpd >= 91
    ) AS turns
    FROM observations o
    WHERE dpd BETWEEN 0 AND 90 AND coalesce(loan_status, '') NOT IN ('Closed', 'Written-Off')
        AND month_no + 12 <= (SELECT max(month_no) FROM observations)
),
chances AS (
    SELECT band, count(*) FILTER (turns) / count(*) AS chance FROM cases GROUP BY band
    UNION ALL
    SELECT 5, 1
),
book AS (
    SELECT product_type, region, if(dpd > 90, 5, (dpd + 59) // 30) AS band, count(*) AS loan_count,
        sum(round(loan_amount * 100)) / 100 AS total_exposure
    FROM loan_book JOIN loan_products USING (product_id) JOIN branches USING (branch_id)
    WHERE dpd >= 0 AND loan_status NOT IN ('Closed', 'Written-Off')
    GROUP BY ALL
)
SELECT product_type, region, ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS dpd_bucket, loan_count,
    total_exposure, total_exposure * 0.6 AS potential_loss, chance AS npa_probability,
    potential_loss * chance AS expected_loss
FROM book LEFT JOIN chances USING (band)
