-- uses: request_terms
SELECT *
FROM request_terms
QUALIFY count(*) OVER (PARTITION BY loan_id) = 1
    AND outcome_alone NOT IN ('invalid', 'no_installments')
