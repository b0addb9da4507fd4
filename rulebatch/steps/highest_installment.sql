SELECT * FROM installments ORDER BY installment_no DESC, loan_id LIMIT 1
