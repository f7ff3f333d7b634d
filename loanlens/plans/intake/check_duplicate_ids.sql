-- Repeated loan ids, with their surplus rows and different versions.
SELECT loan_id, count(*) - 1 AS extra_rows, count(DISTINCT whole_row) AS distinct_versions
FROM loan_staging whole_row
GROUP BY loan_id
HAVING count(*) > 1
