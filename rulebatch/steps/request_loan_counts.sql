-- uses: unique_requests, unique_loans, loans_per_client
SELECT request_id, client_id, coalesce(loan_count, 0) AS loan_count
FROM unique_requests
JOIN unique_loans USING (loan_id)
LEFT JOIN loans_per_client USING (client_id)
