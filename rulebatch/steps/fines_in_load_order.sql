-- uses: prior_year_fines
SELECT due_on, paternal_surname, visit_id, fine
FROM prior_year_fines
ORDER BY due_on, paternal_surname NULLS LAST, visit_id
