-- uses: unique_loans, loyalty_points
WITH year_end AS (
    SELECT client_id, sum(requested_amount)::BIGINT AS total, TRUE AS loaded
    FROM unique_loans
    WHERE year(requested_on) = 2024 AND recorded_at < TIMESTAMP '2025-01-01'
    GROUP BY ALL
)
SELECT client_id, total_requested, points,
    (total // 100000) * CASE
        WHEN type_name IS DISTINCT FROM 'Trabajadores independientes' THEN 1200
        WHEN total < 1000000 THEN 1300
        WHEN total <= 3000000 THEN 1500
        ELSE 1750
    END AS points_before,
    CASE
        WHEN loaded IS NULL THEN 'inserted'
        WHEN total IS DISTINCT FROM total_requested THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM loyalty_points
LEFT JOIN year_end USING (client_id)
