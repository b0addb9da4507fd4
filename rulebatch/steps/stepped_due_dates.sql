WITH RECURSIVE steps AS (
    SELECT loan_id, installment_no, due_on, due_on AS stepped, 0 AS months FROM installments
    UNION ALL
    SELECT loan_id, installment_no, due_on,
        if(stepped = last_day(stepped), last_day(stepped + 1), (stepped + INTERVAL 1 MONTH)::DATE),
        months + 1
    FROM steps
    WHERE months < 3
)
SELECT loan_id, installment_no, due_on, stepped FROM steps WHERE months = 3
