-- uses: visits_per_doctor
SELECT coalesce(max(visit_count), 0) AS max_visits FROM visits_per_doctor
