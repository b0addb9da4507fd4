SELECT loan_id,
    count(*) FILTER (
        installment_no <= 6 AND due_on + 90 < DATE '2025-03-01'
        AND (paid_on IS NULL OR paid_on > due_on + 90)
    ) > 0 AS defaulted
FROM loans
JOIN installments USING (loan_id)
WHERE requested_on BETWEEN DATE '2023-07-01' AND DATE '2024-05-31'
GROUP BY loan_id
