-- uses: unique_loans, final_installments
WITH RECURSIVE stepped AS (
    SELECT loan_id, 0 AS n, installment_no, due_on, amount, product_code
    FROM final_installments
    JOIN unique_loans USING (loan_id)
    WHERE paid_on IS NULL
    UNION ALL
    SELECT loan_id, n + 1, installment_no,
        if(due_on = last_day(due_on), last_day(due_on + 1), (due_on + INTERVAL 1 MONTH)::DATE),
        amount, product_code
    FROM stepped
    WHERE n < 2
)
SELECT loan_id, n, installment_no AS last_no, due_on AS new_end_on,
    (amount::DECIMAL(30, 3) * CASE product_code
        WHEN 1 THEN if(n = 1, 1.000, 1.005) WHEN 2 THEN 1.01 WHEN 3 THEN 1.02
    END)::DECIMAL(18, 3) AS new_amount,
    (n * (new_amount - amount))::DECIMAL(18, 3) AS extra_interest
FROM stepped
WHERE n > 0
