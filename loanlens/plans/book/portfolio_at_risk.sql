-- Delinquent exposure as a percentage of all exposure.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT round(1e4 * sum(if(dpd > 0, principal, 0)) / nullif(sum(principal), 0)) / 100 AS par_pct
FROM loans
