-- uses: prior_year_fines, patient_identity_clusters
SELECT person_id, count(DISTINCT national_id) AS fined_records, count(*) AS fine_count,
    sum(fine) AS total_fine
FROM prior_year_fines
JOIN patient_identity_clusters USING (national_id)
GROUP BY person_id
