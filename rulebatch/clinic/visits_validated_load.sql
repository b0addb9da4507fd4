SELECT year(visited_on)::INT AS visit_year,
    CASE
        WHEN visited_on IS NULL THEN 'no_date'
        WHEN p.national_id IS NULL THEN 'unknown_patient'
        WHEN d.national_id IS NULL THEN 'unknown_doctor'
        WHEN code IS NULL THEN 'unknown_specialty'
        ELSE 'accepted'
    END AS status,
    count(DISTINCT visit_id) AS visit_count,
    count(*) - count(DISTINCT visit_id) AS repeats_dropped,
    count(DISTINCT visit_id) FILTER (recorded_at::DATE > visited_on) AS recorded_late
FROM visits
LEFT JOIN patients p ON p.national_id = patient_id
LEFT JOIN doctors d ON d.national_id = doctor_id
LEFT JOIN code_lists ON list_name = 'specialty' AND code = specialty_code
GROUP BY visit_year, status
