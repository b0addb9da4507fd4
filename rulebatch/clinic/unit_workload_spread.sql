-- uses: listed_loads
WITH compared AS (
    SELECT unit_code, a.national_id, a.visit_count, count(*) AS doctors,
        count(*) FILTER (b.visit_count <= a.visit_count) AS not_busier,
        sum(abs(a.visit_count - b.visit_count)) AS differences
    FROM listed_loads a
    JOIN listed_loads b USING (unit_code)
    GROUP BY ALL
)
SELECT unit_code, count(*) AS doctor_count, count(*) FILTER (visit_count = 0) AS idle_doctors,
    sum(visit_count)::BIGINT AS total_visits, max(visit_count) AS max_visits,
    min(visit_count) FILTER (not_busier >= 0.5 * doctors) AS median_visits,
    min(visit_count) FILTER (not_busier >= 0.9 * doctors) AS p90_visits,
    sum(differences) / 2 / nullif(doctor_count * total_visits, 0) AS gini
FROM compared
GROUP BY unit_code
