-- Each loan's move between buckets since its previous observation.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no,
        CASE WHEN dpd > 90 THEN 5 WHEN dpd >= 0 THEN (dpd + 59) // 30 END AS band
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
moves AS (
    SELECT *, lag(band) OVER (PARTITION BY loan_id ORDER BY month_no) AS prior_band,
        CASE WHEN prior_band IS NULL THEN 'New Entry' WHEN band = 5 AND prior_band < 5 THEN 'New NPA'
            WHEN band < prior_band THEN 'Cured' WHEN band > prior_band THEN 'Rolled' ELSE 'Stable' END AS movement_type
    FROM observations
)
SELECT loan_id, year_month, loan_amount, dpd,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][prior_band] AS prior_bucket,
    ['Current', 'SMA-0', 'SMA-1', 'SMA-2', 'NPA'][band] AS current_bucket,
    movement_type
FROM moves
WHERE prior_band IS NOT NULL
ORDER BY year_month, loan_id
