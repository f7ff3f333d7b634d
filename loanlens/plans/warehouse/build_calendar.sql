-- The daily calendar with the loans due and disbursed on each day.
WITH calendar AS (
    SELECT range::DATE AS full_date, strftime(range, '%Y%m%d')::INT AS date_id
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
)
SELECT date_id, full_date, day(full_date)::INT AS day, month(full_date)::INT AS month,
    monthname(full_date) AS month_name, quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
    isodow(full_date) >= 6 AS is_weekend,
    (SELECT count(*) FROM loan_book WHERE due_date_id = date_id) AS loans_due,
    (SELECT count(*) FROM loan_book WHERE disbursement_date_id = date_id) AS loans_disbursed
FROM calendar
ORDER BY date_id
