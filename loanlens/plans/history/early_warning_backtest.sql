-- What became of warned loans a month later, by urgency tier.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
warned AS (
    SELECT *,
        CASE WHEN dpd >= 85 THEN 'CRITICAL' WHEN dpd >= 75 THEN 'HIGH' WHEN dpd >= 65 THEN 'MEDIUM' ELSE 'WATCH' END
            AS urgency_tier
    FROM observations
    WHERE dpd BETWEEN 61 AND 90
)
SELECT warned.year_month, urgency_tier,
    count(*) AS warnings,
    count(*) FILTER (later.dpd >= 91) AS became_npa,
    count(*) FILTER (later.dpd BETWEEN 1 AND 90) AS still_overdue,
    count(*) FILTER (later.dpd = 0) AS became_current,
    count(*) FILTER (later.dpd IS NULL OR later.dpd < 0) AS no_outcome,
    round(1e4 * became_npa / nullif(warnings - no_outcome, 0)) / 100 AS npa_hit_pct
FROM warned LEFT JOIN observations later ON later.loan_id = warned.loan_id AND later.month_no = warned.month_no + 1
GROUP BY warned.year_month, urgency_tier
