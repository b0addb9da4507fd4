-- uses: yearly_rosters
SELECT lower(email) AS address, count(*) AS doctor_count, count(DISTINCT unit_code) AS unit_count,
    list(national_id ORDER BY national_id) AS doctor_ids
FROM yearly_rosters
WHERE visit_year = 2024
GROUP BY address
HAVING count(*) > 1
