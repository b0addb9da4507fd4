-- uses: unique_loans
WITH totals AS (
    SELECT client_id, year(requested_on)::INT AS loan_year, count(*) AS loan_count,
        sum(requested_amount)::BIGINT AS total_requested
    FROM unique_loans
    WHERE requested_on IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, code_name AS type_name, loan_year, loan_count, total_requested,
    CASE
        WHEN code_name IS DISTINCT FROM 'Trabajadores independientes' THEN 1200
        WHEN total_requested < 1000000 THEN 1300
        WHEN total_requested <= 3000000 THEN 1500
        WHEN total_requested > 3000000 THEN 1750
    END AS rate,
    (total_requested // 100000) * rate AS points
FROM totals
JOIN bank_clients c USING (client_id)
JOIN code_lists ON list_name = 'client_type' AND code = type_code
