-- A quality verdict for each delivered file.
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
),
staged AS (
    SELECT file_name, line_no,
        f[1] AS loan_id, f[2] AS customer_id, f[3] AS customer_name, TRY_CAST(f[4] AS INT) AS age,
        f[5] AS gender, f[6] AS city, f[7] AS product_type, TRY_CAST(f[8] AS DOUBLE) AS loan_amount,
        TRY_CAST(f[9] AS DOUBLE) AS interest_rate, TRY_CAST(f[10] AS INT) AS tenure_months,
        TRY_CAST(f[11] AS DATE) AS disbursement_date, TRY_CAST(f[12] AS DATE) AS due_date,
        TRY_CAST(f[13] AS DATE) AS payment_date, TRY_CAST(f[14] AS DOUBLE) AS emi_amount,
        TRY_CAST(f[15] AS DOUBLE) AS amount_paid, TRY_CAST(f[16] AS INT) AS dpd, f[17] AS branch_id,
        f[18] AS branch_name, f[19] AS agent_id, f[20] AS agent_name, f[21] AS loan_status
    FROM readable
),
files AS (
    SELECT file_name, count(*) FILTER (line_no <> 1 AND raw_line <> '') AS data_lines FROM lines GROUP BY file_name
),
findings AS (
    SELECT file_name, count(*) AS staged_lines,
        count(DISTINCT product_type) FILTER (loan_amount NOT BETWEEN min_amount AND max_amount) AS failed_products,
        [bool_or(loan_id IS NULL), bool_or(customer_id IS NULL), bool_or(customer_name IS NULL),
         bool_or(age IS NULL), bool_or(gender IS NULL), bool_or(city IS NULL), bool_or(product_type IS NULL),
         bool_or(loan_amount IS NULL), bool_or(interest_rate IS NULL), bool_or(tenure_months IS NULL),
         bool_or(disbursement_date IS NULL), bool_or(due_date IS NULL), bool_or(emi_amount IS NULL),
         bool_or(amount_paid IS NULL), bool_or(dpd IS NULL), bool_or(branch_id IS NULL),
         bool_or(branch_name IS NULL), bool_or(agent_id IS NULL), bool_or(agent_name IS NULL),
         bool_or(loan_status IS NULL), count(*) > count(DISTINCT [loan_id]),
         bool_or(loan_status = 'NPA' AND dpd < 91), bool_or(loan_status = 'Written-Off' AND dpd < 91),
         bool_or(loan_status = 'Closed' AND dpd > 0), bool_or(payment_date IS NULL AND amount_paid > 0),
         bool_or(payment_date IS NOT NULL AND amount_paid = 0),
         bool_or(year(disbursement_date) NOT IN (2022, 2023)), bool_or(dpd < 0), bool_or(dpd > 365)] AS row_rules
    FROM staged LEFT JOIN loan_products USING (product_type)
    GROUP BY file_name
)
SELECT file_name,
    coalesce(staged_lines, 0) AS rows_validated,
    data_lines - rows_validated AS rejected_lines,
    8 AS checks_run,
    coalesce(len([broken FOR broken IN row_rules IF broken]) + failed_products, 0)::INT AS issues_found,
    issues_found = 0 AND rejected_lines = 0 AS ready_to_load
FROM files LEFT JOIN findings USING (file_name)
