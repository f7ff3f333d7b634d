-- Skipped, staged and rejected lines per delivered file.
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
SELECT file_name,
    count(*) FILTER (line_no = 1 OR lines.raw_line = '') AS skipped_lines,
    count(readable.f) AS staged_lines,
    count(*) - skipped_lines - staged_lines AS rejected_lines,
    coalesce(sum(round(readable.f[8]::DOUBLE * 1e4)), 0) / 1e4 AS staged_exposure
FROM lines LEFT JOIN readable USING (file_name, line_no)
GROUP BY file_name
