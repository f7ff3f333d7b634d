-- Agents' recovery quartiles from quarter to quarter.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        coalesce(round(emi_amount * 100), 0) AS billed,
        coalesce(round(amount_paid * 100), 0) AS paid
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
quarters AS (
    SELECT agent_id, (month_no - 1) // 3 AS quarter_no, year(due_date) || '-Q' || quarter(due_date) AS year_quarter,
        round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS recovery_rate_pct,
        (ntile(4) OVER (PARTITION BY quarter_no ORDER BY recovery_rate_pct DESC, agent_id))::INT AS quartile
    FROM observations
    WHERE agent_id IS NOT NULL
    GROUP BY agent_id, quarter_no, year_quarter
    HAVING sum(billed) > 0
),
runs AS (
    SELECT *, quarter_no - row_number() OVER (PARTITION BY agent_id, quartile ORDER BY quarter_no) AS run FROM quarters
)
SELECT agent_id, year_quarter, recovery_rate_pct, quartile,
    max(quartile) OVER (PARTITION BY agent_id ORDER BY quarter_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
        AS prev_quartile,
    if(quartile = 4, row_number() OVER (PARTITION BY agent_id, quartile, run ORDER BY quarter_no), 0)::INT
        AS coaching_streak
FROM runs
