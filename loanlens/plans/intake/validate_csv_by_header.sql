-- Every quality rule's result for each delivered file, with its columns found by their header names.
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
        [if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')] END AS f
    FROM loan_csv_lines
),
files AS (
    SELECT file_name, coalesce(any_value(f) FILTER (line_no = 1 AND raw_line <> ''), []) AS names,
        count(*) FILTER (line_no <> 1 AND raw_line <> '') AS data_lines
    FROM lines GROUP BY file_name
),
kept AS (
    SELECT file_name, line_no, [if(x IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, x) FOR x IN f] AS v
    FROM lines JOIN files USING (file_name)
    WHERE line_no <> 1 AND raw_line <> '' AND len(f) = len(names)
),
typed AS (
    SELECT *,
        [v[list_position(names, c)] FOR c IN ['dpd', 'loan_amount', 'amount_paid', 'disbursement_date']] AS compared,
        [if(x SIMILAR TO '-?[0-9]+(\.[0-9]+)?', TRY_CAST(x AS DOUBLE), NULL) FOR x IN compared[:3]] AS numbers,
        numbers[1] AS dpd, numbers[2] AS amount, numbers[3] AS paid,
        if(compared[4] SIMILAR TO '\d{4}-\d\d-\d\d' AND compared[4] > '0001',
            TRY_CAST(compared[4] AS DATE), NULL) AS day,
        v[list_position(names, 'loan_id')] AS loan_id, v[list_position(names, 'loan_status')] AS status,
        v[list_position(names, 'payment_date')] AS paid_on, v[list_position(names, 'product_type')] AS product
    FROM files LEFT JOIN kept USING (file_name)
),
required AS (
    SELECT DISTINCT file_name, unnest(names || string_split('loan_id,customer_id,customer_name,age,gender,city,'
        || 'product_type,loan_amount,interest_rate,tenure_months,disbursement_date,due_date,emi_amount,amount_paid,dpd,'
        || 'branch_id,branch_name,agent_id,agent_name,loan_status', ',')) AS name
    FROM files
),
verdicts(file_name, names, line_no, check_id, rule, uses, applies, broken) AS (
    SELECT file_name, names, line_no, 1, 'null_' || name, [name], true, v[list_position(names, name)] IS NULL
    FROM typed JOIN required USING (file_name) WHERE name <> 'payment_date'
    UNION ALL
    SELECT file_name, names, line_no, 2, 'duplicate_loan_id', ['loan_id'], true,
        row_number() OVER (PARTITION BY file_name, loan_id) > 1
    FROM typed
    UNION ALL
    SELECT file_name, names, line_no, 8, 'amount_' || product_type, ['product_type', 'loan_amount'],
        product = product_type, amount < min_amount OR amount > max_amount
    FROM typed, loan_products
    UNION ALL
    SELECT file_name, names, line_no, r.* FROM typed, LATERAL (VALUES
        (0, 'unreadable_values', [], true, list_count(compared) > list_count(numbers) + (day IS NOT NULL)::INT),
        (3, 'npa_dpd', ['loan_status', 'dpd'], status = 'NPA', dpd < 91),
        (3, 'written_off_dpd', ['loan_status', 'dpd'], status = 'Written-Off', dpd < 91),
        (3, 'closed_dpd', ['loan_status', 'dpd'], status = 'Closed', dpd > 0),
        (4, 'unpaid_amount', ['payment_date', 'amount_paid'], paid_on IS NULL, paid > 0),
        (4, 'paid_amount', ['payment_date', 'amount_paid'], paid_on IS NOT NULL, paid = 0),
        (5, 'disbursement_range', ['disbursement_date'], true, year(day) NOT IN (2022, 2023)),
        (6, 'dpd_negative', ['dpd'], true, dpd < 0),
        (6, 'dpd_extreme', ['dpd'], true, dpd > 365)
    ) r
),
counted AS (
    SELECT file_name, check_id, rule,
        if(bool_and(list_has_all(names, uses)), count(line_no) FILTER (applies), NULL) AS rows_checked,
        if(bool_and(list_has_all(names, uses)), count(line_no) FILTER (applies AND broken), NULL) AS violations
    FROM verdicts GROUP BY file_name, check_id, rule
    UNION ALL
    SELECT file_name, 0, 'unreadable_lines', data_lines, data_lines - count(line_no)
    FROM typed GROUP BY file_name, data_lines
)
SELECT *, coalesce(violations = 0, false) AS passed FROM counted
