-- uses: yearly_rosters
SELECT unit_code, unit_name, list(roster_id ORDER BY roster_id) AS roster_ids,
    list(destination ORDER BY roster_id) AS destinations, count(*) AS doctor_count
FROM yearly_rosters
WHERE visit_year = 2024
GROUP BY ALL
