-- Every loan once for each segment it belongs to.
WITH loans AS (
    SELECT loan_id, branch_id, loan_amount, amount_paid, dpd FROM loan_book
)
SELECT 'delinquent' AS segment, * FROM loans WHERE dpd > 0
UNION ALL
SELECT 'sma2' AS segment, * FROM loans WHERE dpd BETWEEN 61 AND 90
UNION ALL
SELECT 'npa' AS segment, * FROM loans WHERE dpd >= 91
UNION ALL
SELECT 'collected' AS segment, * FROM loans WHERE amount_paid > 0
