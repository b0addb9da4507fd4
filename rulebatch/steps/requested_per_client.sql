-- uses: prior_year_loans
SELECT client_id, sum(requested_amount)::BIGINT AS total_requested
FROM prior_year_loans
WHERE client_id IS NOT NULL
GROUP BY client_id
