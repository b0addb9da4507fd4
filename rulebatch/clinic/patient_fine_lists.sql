-- uses: prior_year_fines
SELECT national_id, list(visit_id ORDER BY due_on, visit_id) AS visit_ids,
    list(fine ORDER BY due_on, visit_id) AS fines, count(*) AS fine_count, sum(fine) AS total_fine
FROM prior_year_fines
GROUP BY national_id
