-- Regional totals, ranked on collection efficiency.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT region,
    count(DISTINCT branch_name) AS branch_count,
    count(*) AS total_loans,
    count(*) FILTER (amount_paid > 0) AS collected_loans,
    count(*) FILTER (dpd > 0) AS delinquent_loans,
    round(sum(principal) / 100) AS total_exposure,
    round(sum(paid) / 100) AS total_collected,
    round(1e4 * collected_loans / nullif(total_loans, 0)) / 100 AS region_collection_efficiency_pct,
    round(1e4 * delinquent_loans / nullif(total_loans, 0)) / 100 AS region_par_pct,
    (rank() OVER (ORDER BY collected_loans / total_loans DESC))::INT AS region_rank
FROM loans JOIN branches USING (branch_id)
GROUP BY region
ORDER BY region_rank, region
