-- uses: prior_year_fines
SELECT visit_id, national_id, days_late, daily_rate, age, age_factor, fine FROM prior_year_fines
