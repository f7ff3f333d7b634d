-- The loans whose standing in the book disagrees with their latest report.
WITH latest AS (
    SELECT *, strftime(due_date, '%Y-%m') AS year_month FROM loan_history
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY year_month DESC, record_id DESC) = 1
)
SELECT f.loan_id,
    if(b.loan_id IS NULL, 'not_in_book', 'differs') AS finding,
    nullif(concat_ws(',', if(b.dpd <> f.dpd, 'dpd', NULL), if(b.loan_status <> f.loan_status, 'loan_status', NULL),
        if(b.loan_amount <> f.loan_amount, 'loan_amount', NULL), if(b.branch_id <> f.branch_id, 'branch_id', NULL),
        if(b.agent_id <> f.agent_id, 'agent_id', NULL)), '') AS differing_columns,
    record_id, year_month,
    b.dpd AS book_dpd, f.dpd AS feed_dpd,
    b.loan_status AS book_loan_status, f.loan_status AS feed_loan_status,
    b.loan_amount AS book_loan_amount, f.loan_amount AS feed_loan_amount,
    b.branch_id AS book_branch_id, f.branch_id AS feed_branch_id,
    b.agent_id AS book_agent_id, f.agent_id AS feed_agent_id
FROM latest f LEFT JOIN loan_book b ON b.loan_id = f.loan_id
WHERE b.loan_id IS NULL OR differing_columns IS NOT NULL
