-- Each loan's running account and recent payment record.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        coalesce(round(emi_amount * 100), 0) AS billed,
        coalesce(round(amount_paid * 100), 0) AS paid
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
)
SELECT loan_id, year_month,
    sum(billed) OVER loan / 100 AS billed_to_date,
    sum(paid) OVER loan / 100 AS paid_to_date,
    sum(billed - paid) OVER loan / 100 AS arrears,
    (count(*) FILTER (paid < billed) OVER (loan RANGE 5 PRECEDING))::INT AS short_months_6,
    max(dpd) OVER (loan RANGE 11 PRECEDING) AS max_dpd_12
FROM observations
WINDOW loan AS (PARTITION BY loan_id ORDER BY month_no)
