WITH entries AS (
    SELECT loan_id, due_on AS entry_on, coalesce(amount, 0) AS charge, 0 AS credit FROM installments
    UNION ALL
    SELECT loan_id, paid_on, 0, coalesce(paid_amount, 0) FROM installments
)
SELECT loan_id, entry_on, sum(charge) AS charged, sum(credit) AS paid,
    sum(sum(charge) - sum(credit)) OVER (PARTITION BY loan_id ORDER BY entry_on) AS balance
FROM entries
WHERE entry_on <= DATE '2025-03-15'
GROUP BY loan_id, entry_on
