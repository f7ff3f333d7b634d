-- Due months ranked by their delinquency rate.
WITH calendar AS (
    SELECT range::DATE AS full_date, strftime(range, '%Y%m%d')::INT AS date_id
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
)
SELECT strftime(full_date, '%Y-%m') AS year_month, monthname(full_date) AS month_name, year(full_date)::INT AS yr,
    count(*) AS total_loans,
    count(*) FILTER (dpd > 0) AS delinquent_loans,
    round(1e4 * delinquent_loans / nullif(total_loans, 0)) / 100 AS delinquency_rate_pct,
    (rank() OVER (ORDER BY delinquency_rate_pct DESC))::INT AS worst_month_rank
FROM loan_book JOIN calendar ON due_date_id = date_id
GROUP BY year_month, month_name, yr
ORDER BY worst_month_rank, year_month
