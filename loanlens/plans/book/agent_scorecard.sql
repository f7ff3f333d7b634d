-- Recovery scorecard, rank and quartile of every agent in every branch.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
),
scores AS (
    SELECT agent_id, agent_name, branch_name, region,
        count(*) AS assigned_loans,
        count(*) FILTER (dpd > 0) AS delinquent_loans,
        count(*) FILTER (dpd >= 91) AS npa_loans,
        round(sum(paid) / 100) AS recovered_amount,
        round(sum(billed) / 100) AS total_emi_due,
        round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS recovery_rate_pct,
        round(1e4 * npa_loans / nullif(assigned_loans, 0)) / 100 AS agent_npa_rate_pct,
        round(1e4 * delinquent_loans / nullif(assigned_loans, 0)) / 100 AS agent_delinquency_rate_pct,
        round(1e1 * sum(if(dpd > 0, dpd, 0)) / nullif(delinquent_loans, 0)) / 10 AS avg_dpd_on_delinquent
    FROM loans JOIN branches USING (branch_id)
    GROUP BY agent_id, agent_name, branch_name, region
)
SELECT *,
    (ntile(4) OVER (ORDER BY recovery_rate_pct DESC NULLS LAST, agent_id, agent_name, branch_name, region))::INT
        AS performance_quartile,
    (rank() OVER (ORDER BY recovery_rate_pct DESC NULLS LAST))::INT AS overall_rank,
    ['Q1 - Top Performer', 'Q2 - Above Average', 'Q3 - Below Average', 'Q4 - Needs Coaching'][performance_quartile]
        AS performance_label
FROM scores
ORDER BY overall_rank, agent_id, agent_name, branch_name, region
