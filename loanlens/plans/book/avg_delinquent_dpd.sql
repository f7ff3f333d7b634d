-- The mean days past due of delinquent loans.
SELECT round(1e1 * sum(if(dpd > 0, dpd, 0)) / nullif(count(*) FILTER (dpd > 0), 0)) / 10 AS avg_delinquent_dpd
FROM loan_book
