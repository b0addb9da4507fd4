-- uses: request_terms
WITH RECURSIVE granted AS (
    SELECT *, row_number() OVER (loan ORDER BY requested_at, request_id) AS turn,
        count(*) OVER loan AS turns
    FROM request_terms
    WHERE outcome_alone IN ('extended', 'settled_and_extended')
    WINDOW loan AS (PARTITION BY loan_id)
), steps AS (
    SELECT *, installment_no + row_number() OVER (PARTITION BY loan_id ORDER BY turn, i) AS new_no
    FROM (SELECT *, unnest(range(1, rows_added + 1)) AS i FROM granted)
), chain AS (
    SELECT DISTINCT loan_id, installment_no, due_on, amount, prior_year_loans > 1 AS settled,
        NULL::BIGINT AS added_by
    FROM granted
    UNION ALL
    SELECT c.loan_id, c.installment_no + 1,
        CASE WHEN c.due_on = last_day(c.due_on) THEN last_day(c.due_on + 1)
            ELSE (c.due_on + INTERVAL 1 MONTH)::DATE END,
        if(i = 1, try_cast(c.amount::DECIMAL(30, 3) * factor AS DECIMAL(18, 3)), c.amount),
        prior_year_loans > 1 AND i = rows_added AND turn < turns, request_id
    FROM chain c
    JOIN steps s ON s.loan_id = c.loan_id AND new_no = c.installment_no + 1
)
SELECT loan_id, installment_no, due_on, amount, if(settled, due_on, NULL) AS paid_on,
    if(settled, amount, NULL) AS paid_amount, added_by
FROM chain
WHERE settled OR added_by IS NOT NULL
