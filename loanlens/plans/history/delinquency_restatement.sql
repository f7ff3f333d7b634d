-- Each month's delinquency rate as first reported and as known now.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
reported AS (
    SELECT loan_id, strftime(due_date, '%Y-%m') AS year_month, record_id, dpd
    FROM loan_history
    WHERE epoch_us(recorded_at) < epoch_us(date_trunc('month', due_date) + INTERVAL 2 MONTH)
    QUALIFY row_number() OVER (PARTITION BY loan_id, year_month ORDER BY record_id DESC) = 1
)
SELECT year_month,
    count(reported.record_id) AS reported_loans,
    count(*) AS final_loans,
    count(*) FILTER (reported.record_id <> observations.record_id) AS corrected_loans,
    round(1e4 * count(*) FILTER (reported.dpd > 0) / nullif(reported_loans, 0)) / 100 AS reported_rate_pct,
    round(1e4 * count(*) FILTER (observations.dpd > 0) / nullif(final_loans, 0)) / 100 AS final_rate_pct,
    round(100 * (final_rate_pct - reported_rate_pct)) / 100 AS restated_by_pct
FROM observations LEFT JOIN reported USING (loan_id, year_month)
GROUP BY year_month
