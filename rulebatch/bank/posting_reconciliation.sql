-- uses: postings_in_force
SELECT loan_id, installment_no,
    CASE
        WHEN i.loan_id IS NULL THEN 'no_installment'
        WHEN posting_id IS NULL THEN if(i.paid_on >= DATE '2024-01-01', 'no_posting', NULL)
        WHEN i.paid_on IS NULL AND p.paid_on IS NOT NULL THEN 'not_booked'
        WHEN i.paid_on IS DISTINCT FROM p.paid_on THEN 'differs'
        WHEN i.paid_amount IS DISTINCT FROM p.paid_amount THEN 'differs'
    END AS finding,
    i.paid_on AS booked_on, i.paid_amount AS booked_amount,
    posting_id, p.paid_on AS posted_on, p.paid_amount AS posted_amount
FROM installments i
FULL JOIN postings_in_force p USING (loan_id, installment_no)
WHERE finding IS NOT NULL
