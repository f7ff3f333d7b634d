-- Daily counts of redelivered, late and faulty records.
WITH records AS (
    SELECT *, make_timestamp(epoch_us(recorded_at))::DATE AS recorded_day, count(*) AS deliveries
    FROM loan_history
    GROUP BY ALL
)
SELECT recorded_day,
    sum(deliveries)::BIGINT AS delivered_rows,
    count(*) AS distinct_records,
    count(*) FILTER (recorded_day - due_date > 30) AS late_records,
    count(*) FILTER (loan_amount + emi_amount + amount_paid + dpd IS NULL) AS missing_values,
    count(*) FILTER (dpd NOT BETWEEN 0 AND 365) AS bad_dpd,
    count(*) FILTER (loan_status IN ('NPA', 'Written-Off') AND dpd < 91 OR loan_status = 'Closed' AND dpd > 0)
        AS bad_status,
    count(*) FILTER (branch_id IS NOT NULL AND region IS NULL) AS unknown_branch
FROM records LEFT JOIN branches USING (branch_id)
GROUP BY recorded_day
