-- Performing loans whose borrower has a non-performing loan in the same month.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        coalesce(round(loan_amount * 100), 0) AS principal
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
defaults AS (
    SELECT customer_id, year_month,
        count(*) AS customer_npa_loans,
        sum(principal) / 100 AS customer_npa_exposure,
        first(loan_id ORDER BY dpd DESC, loan_id) AS worst_loan_id
    FROM observations
    WHERE dpd >= 91
    GROUP BY ALL
)
SELECT loan_id, year_month, customer_id, dpd, loan_amount, customer_npa_loans, customer_npa_exposure, worst_loan_id
FROM observations JOIN defaults USING (customer_id, year_month)
WHERE dpd BETWEEN 0 AND 90
