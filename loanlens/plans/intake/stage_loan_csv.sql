-- The readable lines of the delivered CSV files as typed rows.
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
        [nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')] END AS f
    FROM loan_csv_lines
),
readable AS (
    SELECT * FROM lines
    WHERE line_no <> 1 AND len(f) = 21
        AND [] = [v FOR v IN [f[4], f[10], f[16]]
            IF v IS NOT NULL AND (v NOT SIMILAR TO '-?[0-9]+' OR TRY_CAST(v AS INT) IS NULL)]
        AND [] = [v FOR v IN [f[8], f[9], f[14], f[15]] IF v NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?']
        AND [] = [v FOR v IN f[11:13]
            IF v IS NOT NULL AND (v NOT SIMILAR TO '\d{4}-\d\d-\d\d' OR v < '0001' OR TRY_CAST(v AS DATE) IS NULL)]
)
SELECT file_name, line_no,
    f[1] AS loan_id, f[2] AS customer_id, f[3] AS customer_name, TRY_CAST(f[4] AS INT) AS age,
    f[5] AS gender, f[6] AS city, f[7] AS product_type, TRY_CAST(f[8] AS DOUBLE) AS loan_amount,
    TRY_CAST(f[9] AS DOUBLE) AS interest_rate, TRY_CAST(f[10] AS INT) AS tenure_months,
    TRY_CAST(f[11] AS DATE) AS disbursement_date, TRY_CAST(f[12] AS DATE) AS due_date,
    TRY_CAST(f[13] AS DATE) AS payment_date, TRY_CAST(f[14] AS DOUBLE) AS emi_amount,
    TRY_CAST(f[15] AS DOUBLE) AS amount_paid, TRY_CAST(f[16] AS INT) AS dpd, f[17] AS branch_id,
    f[18] AS branch_name, f[19] AS agent_id, f[20] AS agent_name, f[21] AS loan_status
FROM readable
