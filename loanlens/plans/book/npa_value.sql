-- The exposure on non-performing loans.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT coalesce(sum(if(dpd >= 91, principal, 0)), 0) / 100 AS npa_value
FROM loans
