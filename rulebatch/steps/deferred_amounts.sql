-- uses: applied_requests
SELECT request_id, amount, factor, (amount::DECIMAL(30, 3) * factor)::DECIMAL(18, 3) AS new_amount
FROM applied_requests
WHERE rows_added > 0
