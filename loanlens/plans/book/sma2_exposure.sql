-- The exposure on loans one bucket away from non-performing.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal, round(emi_amount * 100) AS billed, round(amount_paid * 100) AS paid
    FROM loan_book
)
SELECT coalesce(sum(if(dpd BETWEEN 61 AND 90, principal, 0)), 0) / 100 AS sma2_exposure
FROM loans
