-- Collection scorecard and ranks of every branch.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
),
scores AS (
    SELECT branch_id, branch_name, region,
        count(*) AS total_loans,
        count(*) FILTER (amount_paid > 0) AS collected_loans,
        count(*) FILTER (dpd > 0) AS delinquent_loans,
        count(*) FILTER (dpd >= 91) AS npa_loans,
        round(sum(principal) / 100) AS total_exposure,
        round(sum(paid) / 100) AS total_collected,
        round(1e4 * collected_loans / nullif(total_loans, 0)) / 100 AS collection_efficiency_pct,
        round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS emi_collection_rate_pct,
        round(1e4 * delinquent_loans / nullif(total_loans, 0)) / 100 AS par_pct,
        round(1e4 * npa_loans / nullif(total_loans, 0)) / 100 AS npa_rate_pct,
        round(1e4 * sum(if(dpd > 0, principal, 0)) / nullif(sum(principal), 0)) / 100 AS exposure_at_risk_pct,
        round(1e1 * sum(if(dpd > 0, dpd, 0)) / nullif(delinquent_loans, 0)) / 10 AS avg_dpd_delinquent
    FROM loans JOIN branches USING (branch_id)
    GROUP BY branch_id, branch_name, region
)
SELECT *,
    (rank() OVER (ORDER BY collection_efficiency_pct DESC))::INT AS efficiency_rank,
    (rank() OVER (ORDER BY par_pct))::INT AS par_rank,
    if(efficiency_rank <= 3, 'Top Performer', if(efficiency_rank >= 8, 'Needs Attention', 'Average'))
        AS performance_label
FROM scores
ORDER BY efficiency_rank, branch_id
