-- uses: unique_loans, installment_deferral
WITH sides AS (
    SELECT *, FALSE AS deferred FROM installments
    UNION ALL
    SELECT *, TRUE FROM installment_deferral
)
SELECT product_code, date_trunc('month', due_on)::DATE AS due_month,
    count(*) FILTER (NOT deferred) AS open_before,
    count(*) FILTER (deferred) AS open_after,
    coalesce(sum(amount) FILTER (NOT deferred), 0)::DECIMAL(38, 3) AS amount_before,
    coalesce(sum(amount) FILTER (deferred), 0)::DECIMAL(38, 3) AS amount_after,
    count(*) FILTER (deferred AND amount IS NULL) AS unpriced_after
FROM sides
LEFT JOIN unique_loans USING (loan_id)
WHERE paid_on IS NULL
GROUP BY ALL
