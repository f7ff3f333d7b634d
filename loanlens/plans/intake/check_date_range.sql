-- Disbursements outside the lending period.
SELECT 5 AS check_id, 'disbursement_range' AS rule,
    count(*) AS rows_checked,
    count(*) FILTER (year(disbursement_date) NOT IN (2022, 2023)) AS violations,
    min(disbursement_date) AS earliest_date,
    max(disbursement_date) AS latest_date,
    violations = 0 AS passed
FROM loan_staging
