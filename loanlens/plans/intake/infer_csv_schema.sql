-- The narrowest type that fits each column of each delivered file.
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
        [nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')] END AS f
    FROM loan_csv_lines
),
headers AS (
    SELECT file_name, len(f) AS width, unnest(f) AS column_name, unnest(range(1, len(f) + 1)) AS column_no
    FROM lines
    WHERE line_no = 1 AND raw_line <> ''
),
cells AS (
    SELECT headers.*, line_no, if(f[column_no] IN ('NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f[column_no]) AS v
    FROM headers
    LEFT JOIN (SELECT *, len(f) AS width FROM lines WHERE line_no <> 1 AND raw_line <> '') USING (file_name, width)
)
SELECT file_name, column_no::INT AS column_no, coalesce(column_name, '') AS column_name,
    CASE WHEN count(v) = 0 THEN 'string'
        WHEN count(v) = count(TRY_CAST(v AS BIGINT)) FILTER (v SIMILAR TO '-?[0-9]+') THEN 'bigint'
        WHEN count(v) = count(*) FILTER (v SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'double'
        WHEN count(v) = count(TRY_CAST(v AS DATE)) FILTER (v SIMILAR TO '\d{4}-\d\d-\d\d' AND v > '0001') THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(v) AS value_count,
    count(line_no) - count(v) AS missing_count
FROM cells
GROUP BY file_name, column_no, column_name
