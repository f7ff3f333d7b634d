-- Payments as a percentage of delinquent exposure.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT round(1e4 * sum(paid) / nullif(sum(if(dpd > 0, principal, 0)), 0)) / 100 AS recovery_rate_pct
FROM loans
