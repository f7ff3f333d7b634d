-- Kaplan-Meier estimate per product of the share of loans never non-performing.
WITH observations AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no
    FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
),
loans AS (
    SELECT first(product_id ORDER BY month_no) AS product_id,
        bool_or(dpd >= 91) AS defaulted,
        coalesce(min(month_no) FILTER (dpd >= 91), max(month_no)) - min(month_no) AS months
    FROM observations
    WHERE dpd >= 0
    GROUP BY loan_id
)
SELECT product_type, month_no::INT AS month_no,
    count(*) AS at_risk,
    count(*) FILTER (months = month_no AND defaulted) AS npa_events,
    count(*) FILTER (months = month_no AND NOT defaulted) AS censored,
    product(1 - npa_events / at_risk) OVER (PARTITION BY product_type ORDER BY month_no) AS survival
FROM (SELECT *, unnest(range(months + 1)) AS month_no FROM loans) JOIN loan_products USING (product_id)
GROUP BY product_type, month_no
