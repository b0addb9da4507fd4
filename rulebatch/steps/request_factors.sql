-- uses: unique_requests, unique_loans
SELECT request_id, product_code, n,
    CASE product_code
        WHEN 1 THEN CASE n WHEN 1 THEN 1 WHEN 2 THEN 1.005 END WHEN 2 THEN 1.01 WHEN 3 THEN 1.02
    END::DECIMAL(5, 3) AS factor
FROM unique_requests
JOIN unique_loans USING (loan_id)
