SELECT DISTINCT * FROM installment_postings ANTI JOIN installments USING (loan_id, installment_no)
