-- Rank and quartile of every agent under their branch name.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
),
scores AS (
    SELECT branch_name, region, agent_id, agent_name,
        count(*) AS assigned_loans,
        round(sum(paid) / 100) AS recovered_amount,
        count(*) FILTER (dpd >= 91) AS npa_loans,
        round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS recovery_rate_pct,
        sum(paid) / nullif(sum(billed), 0) AS rate
    FROM loans JOIN branches USING (branch_id)
    GROUP BY branch_name, region, agent_id, agent_name
)
SELECT * EXCLUDE (rate),
    (rank() OVER (PARTITION BY branch_name ORDER BY rate DESC NULLS LAST))::INT AS rank_within_branch,
    (ntile(4) OVER (PARTITION BY branch_name ORDER BY rate DESC NULLS LAST, agent_id, agent_name, region))::INT
        AS branch_quartile
FROM scores
ORDER BY branch_name, rank_within_branch, agent_id, agent_name, region
