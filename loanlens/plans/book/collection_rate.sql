-- Payments as a percentage of the instalments billed.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS collection_rate_pct
FROM loans
