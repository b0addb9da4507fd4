-- uses: unique_visits
SELECT unit_code, visited_on, count(*) AS visit_count, count(DISTINCT doctor_id) AS active_doctors,
    count(*) FILTER (recorded_at::DATE > visited_on) AS recorded_late
FROM unique_visits
LEFT JOIN doctors ON national_id = doctor_id
WHERE visited_on IS NOT NULL
GROUP BY ALL
