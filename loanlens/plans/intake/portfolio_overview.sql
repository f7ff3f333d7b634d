-- The extract in one row.
SELECT count(*) AS total_loans,
    round(coalesce(sum(round(loan_amount * 100)), 0) / 100) AS total_exposure,
    round(1e1 * sum(dpd) / nullif(count(dpd), 0)) / 10 AS avg_dpd,
    round(1e1 * sum(if(dpd > 0, dpd, 0)) / nullif(count(*) FILTER (dpd > 0), 0)) / 10 AS avg_overdue_dpd,
    count(*) FILTER (dpd = 0) AS current_loans,
    count(*) FILTER (dpd BETWEEN 1 AND 30) AS sma0_loans,
    count(*) FILTER (dpd BETWEEN 31 AND 60) AS sma1_loans,
    count(*) FILTER (dpd BETWEEN 61 AND 90) AS sma2_loans,
    count(*) FILTER (dpd >= 91) AS npa_loans
FROM loan_staging
