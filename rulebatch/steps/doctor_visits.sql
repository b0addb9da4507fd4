-- uses: unique_visits
SELECT national_id, visit_id, visited_on, unit_code
FROM doctors
LEFT JOIN unique_visits ON doctor_id = national_id AND year(visited_on) = 2024
