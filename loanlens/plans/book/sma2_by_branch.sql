-- Exposure and potential loss of SMA-2 loans per branch.
WITH loans AS (
    SELECT *, round(loan_amount * 100) AS principal FROM loan_book WHERE dpd BETWEEN 61 AND 90
)
SELECT branch_name, region,
    count(*) AS sma2_loan_count,
    round(sum(principal) / 100) AS sma2_exposure,
    round(1e1 * sum(dpd) / nullif(count(*), 0)) / 10 AS avg_dpd,
    min(90 - dpd) AS min_days_to_npa,
    max(90 - dpd) AS max_days_to_npa,
    count(*) FILTER (dpd >= 85) AS critical_count,
    round(sum(principal) * 6 / 1000) AS potential_loss_exposure
FROM loans JOIN branches USING (branch_id)
GROUP BY branch_name, region
ORDER BY sma2_exposure DESC, branch_name, region
