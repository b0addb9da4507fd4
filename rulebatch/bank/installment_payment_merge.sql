-- uses: postings_in_force
SELECT loan_id, installment_no, due_on, amount,
    if(posting_id IS NULL, i.paid_on, p.paid_on) AS paid_on,
    if(posting_id IS NULL, i.paid_amount, p.paid_amount) AS paid_amount,
    posting_id
FROM installments i
LEFT JOIN postings_in_force p USING (loan_id, installment_no)
