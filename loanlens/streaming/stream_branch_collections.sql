-- Each branch's collections over the seven days up to each day.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        coalesce(round(emi_amount * 100), 0) AS billed,
        coalesce(round(amount_paid * 100), 0) AS paid,
        make_timestamp(epoch_us(recorded_at))::DATE AS recorded_day
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
)
SELECT branch_id, recorded_day + days_later AS last_day,
    count(*) AS reports,
    sum(billed) / 100 AS emi_due,
    sum(paid) / 100 AS collected,
    round(1e4 * sum(paid) / nullif(sum(billed), 0)) / 100 AS collection_rate_pct
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_later FROM observations) JOIN branches USING (branch_id)
GROUP BY branch_id, last_day
