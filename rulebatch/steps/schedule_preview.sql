-- uses: installment_deferral
SELECT * FROM installment_deferral
