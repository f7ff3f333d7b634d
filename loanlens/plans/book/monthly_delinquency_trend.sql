-- Delinquency and portfolio at risk by due month, with change and direction.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
),
calendar AS (
    SELECT range::DATE AS full_date, strftime(range, '%Y%m%d')::INT AS date_id
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
),
months AS (
    SELECT strftime(full_date, '%Y-%m') AS year_month,
        count(*) AS total_loans,
        count(*) FILTER (dpd > 0) AS delinquent_loans,
        round(1e4 * delinquent_loans / nullif(total_loans, 0)) / 100 AS delinquency_rate_pct,
        round(1e4 * sum(if(dpd > 0, principal, 0)) / nullif(sum(principal), 0)) / 100 AS par_pct
    FROM loans JOIN calendar ON due_date_id = date_id
    GROUP BY year_month
)
SELECT *,
    lag(delinquency_rate_pct) OVER (ORDER BY year_month) AS prev_month_rate,
    coalesce(round(100 * (delinquency_rate_pct - prev_month_rate)) / 100, 0) AS mom_change_pct,
    if(prev_month_rate IS NULL, 'Baseline', ['Improving', 'Stable', 'Worsening'][sign(mom_change_pct) + 2])
        AS trend_direction
FROM months
ORDER BY year_month
