-- uses: client_year_points
SELECT client_id, type_name, total_requested, rate, points
FROM client_year_points
WHERE loan_year = 2024
