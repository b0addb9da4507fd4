SELECT *
FROM installment_postings
WHERE loan_id IS NOT NULL AND installment_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id, installment_no ORDER BY posted_at DESC, posting_id DESC
) = 1
