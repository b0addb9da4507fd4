-- uses: request_terms
WITH RECURSIVE answered AS (
    SELECT *,
        (installment_no + sum(rows_added) OVER (PARTITION BY loan_id ORDER BY request_id))::INT
            AS last_no
    FROM request_terms
    WHERE outcome_alone NOT IN ('invalid', 'no_installments')
), steps AS (
    SELECT *, last_no - rows_added + i AS new_no
    FROM (SELECT *, unnest(range(1, rows_added + 1)) AS i FROM answered)
), chain AS (
    SELECT DISTINCT loan_id, installment_no, due_on, amount FROM answered
    UNION ALL
    SELECT c.loan_id, c.installment_no + 1,
        CASE WHEN c.due_on = last_day(c.due_on) THEN last_day(c.due_on + 1)
            ELSE (c.due_on + INTERVAL 1 MONTH)::DATE END,
        if(i = 1, try_cast(c.amount::DECIMAL(30, 3) * factor AS DECIMAL(18, 3)), c.amount)
    FROM chain c
    JOIN steps s ON s.loan_id = c.loan_id AND new_no = c.installment_no + 1
)
SELECT request_id, r.loan_id, r.outcome_alone AS outcome, last_no AS last_installment_no,
    c.due_on AS last_due_on, c.amount AS last_amount
FROM request_terms r
LEFT JOIN answered USING (request_id)
LEFT JOIN chain c ON c.loan_id = r.loan_id AND c.installment_no = last_no
