-- The loan-by-month table after all deliveries.
SELECT loan_id, strftime(due_date, '%Y-%m') AS year_month, * EXCLUDE (loan_id, recorded_at),
    make_timestamp(epoch_us(recorded_at)) AS recorded_at
FROM loan_history
QUALIFY row_number() OVER (PARTITION BY loan_id, year_month ORDER BY record_id DESC) = 1
