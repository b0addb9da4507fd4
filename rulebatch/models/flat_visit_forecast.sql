-- uses: unique_visits
WITH days AS (
    SELECT code, DATE '2025-01-01' + unnest(range(59))::INT AS forecast_on,
        (SELECT count(*) / 366 FROM unique_visits
         WHERE specialty_code = code AND year(visited_on) = 2024) AS flat_visits
    FROM code_lists
    WHERE list_name = 'specialty'
)
SELECT code AS specialty_code, forecast_on, count(visit_id) AS actual_visits, flat_visits
FROM days
LEFT JOIN unique_visits v ON v.specialty_code = code AND visited_on = forecast_on
GROUP BY code, forecast_on, flat_visits
