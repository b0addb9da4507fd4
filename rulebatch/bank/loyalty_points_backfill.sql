-- uses: client_year_points
SELECT client_id, loan_year, total_requested, points,
    (sum(coalesce(points, 0)) OVER (PARTITION BY client_id ORDER BY loan_year))::BIGINT
        AS points_to_date
FROM client_year_points
WHERE loan_year < 2025
