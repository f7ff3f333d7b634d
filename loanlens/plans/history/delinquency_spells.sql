-- Each loan's unbroken periods of delinquency.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        coalesce(round(amount_paid * 100), 0) AS paid
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
counted AS (
    SELECT *,
        count(*) FILTER (dpd = 0) OVER (PARTITION BY loan_id ORDER BY month_no) AS cures_before,
        count(*) FILTER (dpd = 0) OVER (PARTITION BY loan_id) AS cures
    FROM observations
)
SELECT loan_id,
    (row_number() OVER (PARTITION BY loan_id ORDER BY cures_before))::INT AS spell_no,
    min(year_month) AS start_month,
    max(year_month) AS end_month,
    count(*) AS months_observed,
    max(dpd) AS peak_dpd,
    sum(paid) / 100 AS paid_in_spell,
    CASE WHEN cures_before < cures THEN 'Cured'
        WHEN last(loan_status ORDER BY month_no) = 'Written-Off' THEN 'Written-Off' ELSE 'Open' END AS outcome
FROM counted
WHERE dpd > 0
GROUP BY loan_id, cures_before, cures
