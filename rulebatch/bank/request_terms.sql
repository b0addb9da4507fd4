-- uses: unique_requests, unique_loans, final_installments
WITH known AS (
    SELECT l.loan_id, l.client_id, product_code, installment_no, due_on, amount,
        (SELECT count(*) FROM unique_loans o
         WHERE o.client_id = l.client_id AND year(o.requested_on) = 2024) AS prior_year_loans
    FROM unique_loans l
    JOIN final_installments USING (loan_id)
    JOIN bank_clients USING (client_id)
)
SELECT *,
    CASE
        WHEN loan_id IS NULL OR n IS NULL THEN 'invalid'
        WHEN prior_year_loans IS NULL THEN 'no_installments'
        WHEN prior_year_loans = 0 THEN 'unchanged'
        WHEN prior_year_loans = 1 THEN 'extended'
        ELSE 'settled_and_extended'
    END AS outcome_alone,
    CASE
        WHEN product_code = 1 AND n = 1 THEN 1
        WHEN product_code = 1 AND n = 2 THEN 1.005
        WHEN product_code = 2 THEN 1.01
        WHEN product_code = 3 THEN 1.02
    END::DECIMAL(5, 3) AS factor,
    if(prior_year_loans > 0 AND n > 0, n, 0) AS rows_added
FROM unique_requests
LEFT JOIN known USING (loan_id)
