-- Risk measures by the borrowers' city, gender and decade of age.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
),
segmented AS (
    SELECT *,
        unnest(['city', 'gender', 'age_decade']) AS attribute,
        unnest([city, gender, (floor(age / 10) * 10)::BIGINT::VARCHAR]) AS segment
    FROM loans JOIN borrowers USING (customer_id)
)
SELECT attribute, segment,
    count(*) AS loan_count,
    count(DISTINCT customer_id) AS customers,
    round(1e4 * count(*) FILTER (dpd > 0) / nullif(count(*), 0)) / 100 AS delinquency_rate_pct,
    round(1e4 * count(*) FILTER (dpd >= 91) / nullif(count(*), 0)) / 100 AS npa_rate_pct,
    round(1e4 * sum(if(dpd > 0, principal, 0)) / nullif(sum(principal), 0)) / 100 AS par_pct,
    round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS collection_rate_pct
FROM segmented
GROUP BY attribute, segment
