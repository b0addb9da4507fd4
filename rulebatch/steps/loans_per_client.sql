SELECT client_id, count(DISTINCT loan_id) AS loan_count
FROM loans
WHERE client_id IS NOT NULL AND year(requested_on) = 2024
GROUP BY client_id
