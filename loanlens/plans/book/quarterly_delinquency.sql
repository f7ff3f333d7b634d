-- Delinquency, non-performing loans and portfolio at risk by due quarter.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
),
calendar AS (
    SELECT range::DATE AS full_date, strftime(range, '%Y%m%d')::INT AS date_id
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
)
SELECT year(full_date) || '-Q' || quarter(full_date) AS year_quarter,
    count(*) AS total_loans,
    count(*) FILTER (dpd > 0) AS delinquent_loans,
    count(*) FILTER (dpd >= 91) AS npa_loans,
    round(1e4 * delinquent_loans / nullif(total_loans, 0)) / 100 AS delinquency_rate_pct,
    round(1e4 * npa_loans / nullif(total_loans, 0)) / 100 AS npa_rate_pct,
    round(1e4 * sum(if(dpd > 0, principal, 0)) / nullif(sum(principal), 0)) / 100 AS par_pct,
    lag(delinquency_rate_pct) OVER (ORDER BY year_quarter) AS prev_quarter_rate
FROM loans JOIN calendar ON due_date_id = date_id
GROUP BY year_quarter
ORDER BY year_quarter
