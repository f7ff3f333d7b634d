-- What loans paid after first turning non-performing, against a recovery of 40 percent.
WITH observations AS (
    SELECT *, year(due_date) * 12 + month(due_date) AS month_no FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
defaults AS (
    SELECT * FROM observations WHERE dpd >= 91 QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY month_no) = 1
),
loans AS (
    SELECT product_id, year(due_date) || '-Q' || quarter(due_date) AS year_quarter,
        coalesce(round(loan_amount * 100), 0) AS principal,
        (SELECT coalesce(sum(round(amount_paid * 100)), 0) FROM observations
            WHERE loan_id = d.loan_id AND month_no > d.month_no) AS paid,
        (SELECT if(loan_status IN ('Closed', 'Written-Off'), loan_status, 'Open') FROM observations
            WHERE loan_id = d.loan_id ORDER BY month_no DESC LIMIT 1) AS outcome
    FROM defaults d
)
SELECT product_type, year_quarter, outcome, count(*) AS loan_count,
    sum(principal) / 100 AS npa_exposure,
    sum(paid) / 100 AS recovered_amount,
    round(1e4 * sum(paid) / nullif(sum(principal), 0)) / 100 AS recovered_pct,
    round((2 * sum(principal) - 5 * sum(paid)) / 500) AS shortfall
FROM loans JOIN loan_products USING (product_id)
GROUP BY product_type, year_quarter, outcome
