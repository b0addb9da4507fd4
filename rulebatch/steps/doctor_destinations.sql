-- uses: doctor_years
SELECT national_id, unit_code, visit_count, destination FROM doctor_years WHERE visit_year = 2024
