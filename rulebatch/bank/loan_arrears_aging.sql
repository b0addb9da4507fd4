-- uses: unique_loans
WITH aged AS (
    SELECT loan_id, sum(coalesce(amount, 0)) AS open_amount,
        coalesce(sum(amount) FILTER (overdue), 0) AS overdue_amount,
        count(*) FILTER (overdue) AS overdue_count,
        coalesce(DATE '2025-03-15' - min(due_on) FILTER (overdue), 0)::INT AS days_past_due
    FROM (SELECT *, due_on < DATE '2025-03-15' AS overdue FROM installments)
    WHERE paid_on IS NULL OR paid_on > DATE '2025-03-15'
    GROUP BY loan_id
)
SELECT loan_id, client_id, product_code, open_amount, overdue_amount, overdue_count, days_past_due,
    CASE
        WHEN days_past_due > 90 THEN 'over_90' WHEN days_past_due > 60 THEN '61-90'
        WHEN days_past_due > 30 THEN '31-60' WHEN days_past_due > 0 THEN '1-30' ELSE 'current'
    END AS bucket
FROM aged
LEFT JOIN unique_loans USING (loan_id)
