-- uses: applied_requests, installment_deferral
SELECT request_id, r.loan_id, client_id, concat(first_name, ' ', paternal_surname) AS client_name,
    prior_year_loans, product_code, r.amount AS installment_amount, factor,
    s.due_on AS last_due_on, s.installment_no AS last_installment_no
FROM applied_requests r
JOIN bank_clients USING (client_id)
JOIN installment_deferral s ON s.loan_id = r.loan_id
QUALIFY s.installment_no = max(s.installment_no) OVER (PARTITION BY request_id)
