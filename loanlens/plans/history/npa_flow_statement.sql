-- Monthly stock of non-performing loans, with additions, upgrades and write-offs.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        coalesce(round(loan_amount * 100), 0) AS principal
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
spans AS (
    SELECT *, coalesce(lead(month_no) OVER (PARTITION BY loan_id ORDER BY month_no), max(month_no) OVER () + 1) AS until
    FROM observations
    WHERE dpd >= 0
),
positions AS (
    SELECT loan_id, principal, unnest(range(spans.month_no, until)) AS month_no,
        loan_status IS NOT DISTINCT FROM 'Written-Off' AS written_off,
        dpd >= 91 AND NOT written_off AS in_stock
    FROM spans
)
SELECT printf('%04d-%02d', (month_no - 1) // 12, (month_no - 1) % 12 + 1) AS year_month,
    count(*) FILTER (was_in_stock) AS opening_loans,
    count(*) FILTER (in_stock AND NOT was_in_stock) AS added_loans,
    count(*) FILTER (was_in_stock AND NOT in_stock AND NOT written_off) AS upgraded_loans,
    count(*) FILTER (was_in_stock AND written_off) AS written_off_loans,
    count(*) FILTER (in_stock) AS closing_loans,
    sum(if(in_stock, principal, 0)) / 100 AS closing_exposure
FROM (SELECT *, lag(in_stock, 1, false) OVER (PARTITION BY loan_id ORDER BY month_no) AS was_in_stock FROM positions)
GROUP BY month_no
