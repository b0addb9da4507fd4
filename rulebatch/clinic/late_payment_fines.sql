-- uses: prior_year_fines
SELECT national_id, check_digit, full_name, visit_id, due_on, paid_on, days_late, specialty_name,
    fine
FROM prior_year_fines
