-- The five agents with the worst recovery rates.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT 'Bottom 5' AS category,
    (rank() OVER (ORDER BY sum(paid) / nullif(sum(billed), 0) NULLS FIRST))::INT AS agent_rank,
    agent_id, agent_name, branch_name,
    count(*) AS assigned_loans,
    round(sum(paid) / 100) AS recovered_amount,
    round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS recovery_rate_pct
FROM loans JOIN branches USING (branch_id)
GROUP BY agent_id, agent_name, branch_name
ORDER BY agent_rank, agent_id, agent_name, branch_name
LIMIT 5
