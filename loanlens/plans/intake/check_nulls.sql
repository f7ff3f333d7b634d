-- Missing values in each required column.
WITH results (check_id, rule, rows_checked, violations) AS (
    SELECT 1, 'null_' || name, all_rows, all_rows - filled
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(* EXCLUDE (payment_date))) FROM loan_staging)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (all_rows))))
)
SELECT *, violations = 0 AS passed FROM results
