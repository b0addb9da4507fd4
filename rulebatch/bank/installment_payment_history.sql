WITH opening AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM installment_postings)
    WHERE loan_id IS NOT NULL AND installment_no IS NOT NULL
    WINDOW w AS (PARTITION BY loan_id, installment_no ORDER BY posted_at, posting_id)
    QUALIFY row_number() OVER w = 1
        OR paid_on IS DISTINCT FROM lag(paid_on) OVER w
        OR paid_amount IS DISTINCT FROM lag(paid_amount) OVER w
)
SELECT loan_id, installment_no, (row_number() OVER w)::INT AS version_no, posting_id, paid_on,
    paid_amount, posted_at AS valid_from, lead(posted_at) OVER w AS valid_to
FROM opening
WINDOW w AS (PARTITION BY loan_id, installment_no ORDER BY posted_at, posting_id)
