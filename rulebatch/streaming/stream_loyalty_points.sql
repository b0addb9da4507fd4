-- uses: client_year_points
SELECT client_id, loan_year, loan_count, total_requested, points FROM client_year_points
