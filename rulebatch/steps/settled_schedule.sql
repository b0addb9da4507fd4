-- uses: applied_requests
SELECT loan_id, installment_no, i.due_on, i.amount,
    if(prior_year_loans > 1, i.due_on, paid_on) AS paid_on,
    if(prior_year_loans > 1, i.amount, paid_amount) AS paid_amount
FROM installments i
LEFT JOIN applied_requests USING (loan_id, installment_no)
