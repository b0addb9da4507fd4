-- uses: request_terms
SELECT request_id, loan_id, n,
    CASE WHEN outcome_alone <> 'invalid' AND count(*) OVER (PARTITION BY loan_id) > 1
        THEN 'duplicate_request' ELSE outcome_alone END AS outcome
FROM request_terms
