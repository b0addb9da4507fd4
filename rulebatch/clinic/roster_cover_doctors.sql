-- uses: yearly_rosters
WITH seen AS (
    SELECT DISTINCT doctor_id, unit_code, patient_id
    FROM visits
    JOIN doctors ON national_id = doctor_id
    WHERE year(visited_on) = 2024 AND patient_id IS NOT NULL
), best AS (
    SELECT a.doctor_id, b.doctor_id AS cover_doctor_id, count(*) AS shared
    FROM seen a
    JOIN seen b USING (unit_code, patient_id)
    WHERE a.doctor_id <> b.doctor_id
    GROUP BY a.doctor_id, b.doctor_id
    QUALIFY row_number() OVER (PARTITION BY a.doctor_id ORDER BY count(*) DESC, b.doctor_id) = 1
)
SELECT national_id AS doctor_id,
    (SELECT count(*) FROM seen s WHERE s.doctor_id = r.national_id) AS patient_count,
    cover_doctor_id, coalesce(shared, 0) AS shared_patients
FROM yearly_rosters r
LEFT JOIN best ON best.doctor_id = national_id
WHERE visit_year = 2024
