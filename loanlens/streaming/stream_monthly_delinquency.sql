-- Delinquency and portfolio at risk per due month of the feed.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        coalesce(round(loan_amount * 100), 0) AS principal
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
)
SELECT year_month,
    count(*) AS total_loans,
    count(*) FILTER (dpd > 0) AS delinquent_loans,
    count(*) FILTER (dpd >= 91) AS npa_loans,
    sum(principal) / 100 AS total_exposure,
    round(1e4 * delinquent_loans / nullif(total_loans, 0)) / 100 AS delinquency_rate_pct,
    round(1e4 * sum(if(dpd > 0, principal, 0)) / nullif(sum(principal), 0)) / 100 AS par_pct
FROM observations
GROUP BY year_month
