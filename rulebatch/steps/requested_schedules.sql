SELECT * FROM installments WHERE loan_id IN (SELECT loan_id FROM deferral_requests)
