-- The percentage of loans that are non-performing.
SELECT round(1e4 * count(*) FILTER (dpd >= 91) / nullif(count(*), 0)) / 100 AS npa_rate_pct
FROM loan_book
