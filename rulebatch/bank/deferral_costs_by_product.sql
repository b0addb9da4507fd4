-- uses: applied_requests, new_installments
WITH added AS (
    SELECT loan_id, count(*) AS new_rows, count(amount) AS priced, sum(amount) AS new_total
    FROM new_installments
    GROUP BY loan_id
)
SELECT product_code, count(*) AS requests,
    coalesce(sum(new_rows), 0)::BIGINT AS installments_added,
    coalesce(sum(new_rows - priced), 0)::BIGINT AS unpriced_installments,
    coalesce(sum(new_total - priced * i.amount), 0) AS interest_earned,
    coalesce(sum(i.amount) FILTER (prior_year_loans > 1 AND paid_on IS NULL), 0) AS written_off,
    count(paid_on) FILTER (prior_year_loans > 1) AS payments_overwritten
FROM applied_requests
JOIN installments i USING (loan_id, installment_no)
LEFT JOIN added USING (loan_id)
WHERE prior_year_loans > 0
GROUP BY product_code
