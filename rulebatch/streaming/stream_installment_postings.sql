-- uses: installment_payment_merge
SELECT * FROM installment_payment_merge
