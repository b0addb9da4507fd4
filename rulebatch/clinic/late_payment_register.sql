-- uses: prior_year_fines
SELECT row_number() OVER w AS entry_no, visit_id, due_on, full_name, fine,
    sum(coalesce(fine, 0)) OVER w AS running_total
FROM prior_year_fines
WINDOW w AS (ORDER BY due_on, paternal_surname NULLS LAST, visit_id)
