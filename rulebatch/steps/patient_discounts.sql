SELECT national_id, date_sub('year', born_on, DATE '2025-03-15')::INT AS age,
    CASE
        WHEN age < 65 THEN 1 WHEN age <= 70 THEN 0.98 WHEN age <= 75 THEN 0.95
        WHEN age <= 80 THEN 0.92 WHEN age <= 85 THEN 0.90 WHEN age <= 120 THEN 0.80
    END::DECIMAL(3, 2) AS age_factor
FROM patients
