-- uses: visits_per_doctor
SELECT * FROM visits_per_doctor QUALIFY visit_count < max(visit_count) OVER ()
