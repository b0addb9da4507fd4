SELECT loan_id, min(installment_no) AS first_no, max(installment_no) AS last_no,
    count(*) FILTER (paid_on IS NULL) AS unpaid_count, sum(coalesce(amount, 0)) AS streak_amount
FROM (
    SELECT *, installment_no - rank() OVER (PARTITION BY loan_id ORDER BY installment_no) AS streak
    FROM installments
    WHERE due_on < DATE '2025-03-15' AND (paid_on IS NULL OR paid_on > due_on)
)
GROUP BY loan_id, streak
HAVING count(*) >= 3
