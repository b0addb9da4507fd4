-- uses: doctor_years
SELECT unit_code, national_id, visit_count
FROM doctor_years
JOIN code_lists ON list_name = 'unit' AND code = unit_code
WHERE visit_year = 2024
