-- uses: client_year_points
SELECT type_code,
    (row_number() OVER (PARTITION BY type_code ORDER BY points DESC, client_id))::INT AS place,
    client_id, points, points / sum(points) OVER (PARTITION BY type_code) AS share
FROM client_year_points
WHERE loan_year = 2024 AND points > 0
QUALIFY place <= 20
