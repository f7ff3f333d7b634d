-- Each agent's first 25 overdue loans to chase.
SELECT agent_id,
    (row_number() OVER (PARTITION BY agent_id ORDER BY dpd DESC, loan_amount DESC, loan_id))::INT AS call_order,
    loan_id, dpd, loan_amount, customer_name, city,
    ['Soft reminder calls', 'Field collection visit', 'URGENT - Legal notice + calls'][(dpd + 29) // 30]
        AS action_required,
    count(*) OVER (PARTITION BY agent_id) AS agent_backlog
FROM loan_book LEFT JOIN borrowers USING (customer_id)
WHERE dpd BETWEEN 1 AND 90
QUALIFY call_order <= 25
