-- uses: doctor_visits
SELECT national_id, count(visit_id) AS visit_count FROM doctor_visits GROUP BY national_id
