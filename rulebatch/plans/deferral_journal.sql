-- uses: request_terms
WITH RECURSIVE taken AS (
    SELECT *,
        CASE WHEN requested_at < DATE '2025-02-01' THEN DATE '2025-02-01'
            WHEN requested_at < DATE '2025-03-01' THEN DATE '2025-03-01'
            ELSE DATE '2025-03-15' END AS run_on
    FROM request_terms
), judged AS (
    SELECT *,
        if(outcome_alone <> 'invalid' AND count(*) OVER (PARTITION BY loan_id, run_on) > 1,
            'duplicate_request', outcome_alone) AS outcome
    FROM taken
), applied AS (
    SELECT *, (installment_no + sum(rows_added) OVER loan)::INT AS last_no,
        lag(rows_added) OVER loan AS added_before
    FROM judged
    WHERE outcome IN ('unchanged', 'extended', 'settled_and_extended')
    WINDOW loan AS (PARTITION BY loan_id ORDER BY run_on)
), steps AS (
    SELECT *, last_no - rows_added + i AS new_no
    FROM (SELECT *, unnest(range(1, rows_added + 1)) AS i FROM applied)
), chain AS (
    SELECT DISTINCT loan_id, installment_no, due_on, amount FROM applied
    UNION ALL
    SELECT c.loan_id, c.installment_no + 1,
        CASE WHEN c.due_on = last_day(c.due_on) THEN last_day(c.due_on + 1)
            ELSE (c.due_on + INTERVAL 1 MONTH)::DATE END,
        if(i = 1, try_cast(c.amount::DECIMAL(30, 3) * factor AS DECIMAL(18, 3)), c.amount)
    FROM chain c
    JOIN steps s ON s.loan_id = c.loan_id AND new_no = c.installment_no + 1
)
SELECT request_id, j.run_on, j.loan_id, j.outcome, a.client_id,
    if(a.client_id IS NULL, NULL, concat(first_name, ' ', paternal_surname)) AS client_name,
    a.prior_year_loans, a.product_code, earlier.amount AS installment_amount, a.factor, a.rows_added,
    last_no AS last_installment_no, later.due_on AS last_due_on,
    CASE WHEN j.outcome <> 'settled_and_extended' THEN NULL
        WHEN added_before IS NULL THEN booked.paid_on
        WHEN added_before = 0 THEN earlier.due_on END AS replaced_paid_on,
    CASE WHEN j.outcome <> 'settled_and_extended' THEN NULL
        WHEN added_before IS NULL THEN booked.paid_amount
        WHEN added_before = 0 THEN earlier.amount END AS replaced_paid_amount
FROM judged j
LEFT JOIN applied a USING (request_id)
LEFT JOIN bank_clients c ON c.client_id = a.client_id
LEFT JOIN installments booked ON booked.loan_id = a.loan_id AND booked.installment_no = a.installment_no
LEFT JOIN chain earlier
    ON earlier.loan_id = a.loan_id AND earlier.installment_no = last_no - a.rows_added
LEFT JOIN chain later ON later.loan_id = a.loan_id AND later.installment_no = last_no
