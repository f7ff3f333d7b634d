-- Non-performing value and added loss per region if overdue loans age further.
WITH scenarios AS (
    SELECT region, dpd, round(loan_amount * 100) AS principal, unnest([0, 30, 60, 90]) AS extra_days
    FROM loan_book JOIN branches USING (branch_id)
)
SELECT region, extra_days,
    count(*) FILTER (stressed >= 91) AS npa_loans,
    round(1e4 * npa_loans / nullif(count(*), 0)) / 100 AS npa_rate_pct,
    sum(if(stressed >= 91, principal, 0)) / 100 AS npa_value,
    sum(if(stressed BETWEEN 61 AND 90, principal, 0)) / 100 AS sma2_exposure,
    round(sum(if(stressed >= 91 AND dpd < 91, principal, 0)) * 6 / 1000) AS added_loss
FROM (SELECT *, dpd::BIGINT + if(dpd > 0, extra_days, 0) AS stressed FROM scenarios)
GROUP BY region, extra_days
ORDER BY region, extra_days
