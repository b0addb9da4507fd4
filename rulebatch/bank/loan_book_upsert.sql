-- uses: unique_loans, loan_file_ingest
WITH changes AS (
    SELECT * FROM loan_file_ingest
    WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY loan_id)
)
SELECT loan_id, c.client_id, c.requested_on, c.requested_amount, c.product_code,
    CASE
        WHEN b.loan_id IS NULL THEN 'inserted'
        WHEN b.client_id IS DISTINCT FROM c.client_id
            OR b.requested_on IS DISTINCT FROM c.requested_on
            OR b.requested_amount IS DISTINCT FROM c.requested_amount
            OR b.product_code IS DISTINCT FROM c.product_code THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    line_id
FROM changes c
LEFT JOIN unique_loans b USING (loan_id)
UNION ALL
SELECT loan_id, client_id, requested_on, requested_amount, product_code, 'unchanged', NULL
FROM unique_loans
ANTI JOIN changes USING (loan_id)
