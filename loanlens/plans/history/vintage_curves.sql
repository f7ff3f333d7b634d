-- The share of each disbursement cohort that has been non-performing by each age.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
cohorts AS (
    SELECT loan_id, date_trunc('month', min(disbursement_date)) AS cohort_start FROM observations GROUP BY loan_id
),
on_book AS (
    SELECT loan_id, dpd, cohort_start, datediff('month', cohort_start, due_date) AS age
    FROM observations JOIN cohorts USING (loan_id)
    WHERE due_date >= cohort_start
),
curves AS (
    SELECT cohort_start, age,
        (SELECT count(*) FROM cohorts WHERE cohort_start = o.cohort_start) AS cohort_loans,
        count(*) AS observed_loans,
        count(*) FILTER (dpd > 0) AS delinquent_loans,
        (SELECT count(DISTINCT loan_id) FROM on_book WHERE cohort_start = o.cohort_start AND age <= o.age AND dpd >= 91)
            AS ever_npa_loans
    FROM on_book o
    GROUP BY cohort_start, age
)
SELECT strftime(cohort_start, '%Y-%m') AS cohort, age::INT AS months_on_book,
    cohort_loans, observed_loans, delinquent_loans, ever_npa_loans,
    round(1e4 * ever_npa_loans / nullif(cohort_loans, 0)) / 100 AS ever_npa_pct
FROM curves
