SELECT * FROM installments QUALIFY installment_no = max(installment_no) OVER (PARTITION BY loan_id)
