-- Nulls, distinct values and extremes of every column of the extract.
WITH profiles AS (
    SELECT {
        'type': typeof(min(COLUMNS(*))),
        'nulls': count(*) - count(COLUMNS(*)),
        'different': count(DISTINCT COLUMNS(*)),
        'lowest': min(COLUMNS(*))::VARCHAR,
        'highest': max(COLUMNS(*))::VARCHAR,
        'longest': max(length(COLUMNS(*)::VARCHAR))
    }
    FROM loan_staging
)
SELECT column_name,
    p.nulls AS null_count,
    p.nulls = 0 OR column_name = 'payment_date' AS null_check_passed,
    p.different AS distinct_count,
    if(p.type IN ('INTEGER', 'DOUBLE'), TRY_CAST(p.lowest AS DOUBLE), NULL) AS min_number,
    if(p.type IN ('INTEGER', 'DOUBLE'), TRY_CAST(p.highest AS DOUBLE), NULL) AS max_number,
    if(p.type = 'DATE', TRY_CAST(p.lowest AS DATE), NULL) AS earliest_date,
    if(p.type = 'DATE', TRY_CAST(p.highest AS DATE), NULL) AS latest_date,
    if(p.type = 'VARCHAR', p.longest::INT, NULL) AS max_length
FROM profiles UNPIVOT (p FOR column_name IN (COLUMNS(*)))
