-- uses: applied_requests, deferred_amounts
WITH RECURSIVE added AS (
    SELECT loan_id, installment_no, due_on, new_amount, 0 AS step, rows_added
    FROM applied_requests
    JOIN deferred_amounts USING (request_id)
    UNION ALL
    SELECT loan_id, installment_no + 1,
        if(due_on = last_day(due_on), last_day(due_on + 1), (due_on + INTERVAL 1 MONTH)::DATE),
        new_amount, step + 1, rows_added
    FROM added
    WHERE step < rows_added
)
SELECT loan_id, installment_no, due_on, new_amount AS amount FROM added WHERE step > 0
