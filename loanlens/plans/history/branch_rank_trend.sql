-- Each branch's collection efficiency and rank from month to month.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
months AS (
    SELECT branch_id, year_month, month_no,
        count(*) AS total_loans,
        count(*) FILTER (amount_paid > 0) AS collected,
        round(1e4 * collected / nullif(total_loans, 0)) / 100 AS efficiency_pct,
        round(1e4 * sum(collected) OVER recent / nullif(sum(total_loans) OVER recent, 0)) / 100 AS efficiency_3m_pct,
        (rank() OVER (PARTITION BY month_no ORDER BY efficiency_pct DESC))::INT AS month_rank
    FROM observations JOIN branches USING (branch_id)
    GROUP BY branch_id, year_month, month_no
    WINDOW recent AS (PARTITION BY branch_id ORDER BY month_no RANGE 2 PRECEDING)
)
SELECT now.branch_id, now.year_month, now.total_loans, now.efficiency_pct, now.efficiency_3m_pct, now.month_rank,
    previous.month_rank - now.month_rank AS rank_change
FROM months now LEFT JOIN months previous ON previous.branch_id = now.branch_id AND previous.month_no = now.month_no - 1
