-- The percentage of loans with an overdue payment.
SELECT round(1e4 * count(*) FILTER (dpd > 0) / nullif(count(*), 0)) / 100 AS delinquency_rate_pct
FROM loan_book
