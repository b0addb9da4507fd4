-- uses: request_actions, applied_requests
SELECT request_id, r.loan_id, outcome, client_id, prior_year_loans, factor, rows_added,
    installment_no + rows_added AS last_installment_no
FROM request_actions r
LEFT JOIN applied_requests USING (request_id)
