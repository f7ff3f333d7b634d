-- The loans and exposure of each bucket before and after merging the extract, and the changes in between.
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
),
paired AS (
    SELECT [CASE WHEN d < 0 THEN 'Unknown' WHEN d > 90 THEN 'NPA'
            ELSE ['Current', 'SMA-0', 'SMA-1', 'SMA-2'][(d + 59) // 30] END
        FOR d IN [stored.dpd, coalesce(incoming.dpd, stored.dpd)]] AS buckets,
        round(stored.loan_amount * 100) AS cents_before,
        round(coalesce(incoming.loan_amount, stored.loan_amount) * 100) AS cents_after
    FROM loan_book stored FULL JOIN incoming USING (loan_id)
),
entries AS (
    SELECT *, buckets[1] AS earlier, buckets[2] AS later, unnest(list_distinct(buckets)) AS dpd_bucket FROM paired
)
SELECT dpd_bucket,
    count(*) FILTER (earlier = dpd_bucket) AS opening_loans,
    count(*) FILTER (earlier IS NULL) AS inserted_loans,
    count(*) FILTER (earlier <> dpd_bucket) AS moved_in,
    count(*) FILTER (later <> dpd_bucket) AS moved_out,
    count(*) FILTER (later = dpd_bucket) AS closing_loans,
    sum(if(earlier = dpd_bucket, cents_before, 0)) / 100 AS opening_exposure,
    sum(if(later = dpd_bucket, cents_after, 0)) / 100 AS closing_exposure
FROM entries
GROUP BY dpd_bucket
