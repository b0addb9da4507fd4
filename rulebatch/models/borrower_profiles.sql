-- uses: unique_loans
WITH borrowed AS (
    SELECT * FROM unique_loans JOIN bank_clients USING (client_id) WHERE requested_amount > 0
), repaid AS (
    SELECT client_id, avg((paid_on IS NULL OR paid_on > due_on)::INT) AS late
    FROM borrowed
    JOIN installments USING (loan_id)
    WHERE due_on < DATE '2025-03-01'
    GROUP BY client_id
)
SELECT client_id, count(*) AS loan_count, avg(requested_amount) AS mean_amount,
    coalesce(late, 0) AS late_share
FROM borrowed
LEFT JOIN repaid USING (client_id)
GROUP BY client_id, late
