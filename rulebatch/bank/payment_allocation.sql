-- Each side ends in an endless entry without a number, which takes what the other side has left.
WITH entries AS (
    SELECT loan_id, 'charge' AS side, installment_no, due_on AS day, amount::DECIMAL(38, 3) AS money
    FROM installments
    WHERE due_on IS NOT NULL AND amount > 0
    UNION ALL
    SELECT loan_id, 'receipt', installment_no, paid_on, paid_amount
    FROM installments
    WHERE paid_on <= DATE '2025-03-15' AND paid_amount > 0
    UNION ALL
    SELECT DISTINCT loan_id, unnest(['charge', 'receipt']), NULL, NULL, '1e30'::DECIMAL(38, 3)
    FROM installments
), stretches AS (
    SELECT *, sum(money) OVER (PARTITION BY loan_id, side ORDER BY day NULLS LAST, installment_no)
        AS ends_at
    FROM entries
)
SELECT loan_id, r.installment_no AS receipt_no, c.installment_no AS charge_no,
    (least(r.ends_at, c.ends_at) - greatest(r.ends_at - r.money, c.ends_at - c.money))
        ::DECIMAL(18, 3) AS portion,
    if(c.day IS NULL, NULL, greatest(coalesce(r.day, DATE '2025-03-15') - c.day, 0))::INT
        AS days_late
FROM (FROM stretches WHERE side = 'receipt') r
JOIN (FROM stretches WHERE side = 'charge') c USING (loan_id)
WHERE r.ends_at > c.ends_at - c.money AND c.ends_at > r.ends_at - r.money
    AND coalesce(r.installment_no, c.installment_no) IS NOT NULL
