-- Overdue borrowers ranked by exposure, with their cumulative share.
WITH overdue AS (
    SELECT customer_id, sum(round(loan_amount * 100)) AS cents
    FROM loan_book
    WHERE dpd > 0 AND loan_amount > 0
    GROUP BY customer_id
)
SELECT customer_id,
    cents / 100 AS overdue_exposure,
    row_number() OVER ranking AS borrower_rank,
    cents / sum(cents) OVER () * 100 AS share_pct,
    sum(cents) OVER ranking / sum(cents) OVER () * 100 AS cumulative_share_pct
FROM overdue
WINDOW ranking AS (ORDER BY cents DESC, customer_id)
