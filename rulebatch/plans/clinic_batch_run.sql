-- uses: prior_year_fines, yearly_rosters, top_visit_count
WITH roster AS (SELECT * FROM yearly_rosters WHERE visit_year = 2024)
SELECT DATE '2025-03-15' AS as_of, count(*) AS fine_rows, count(*) - count(fine) AS null_fines,
    coalesce(sum(fine), 0) AS total_fines, count(*) > 0 AS fines_published,
    (SELECT max_visits FROM top_visit_count) AS max_visits,
    (SELECT count(*) FROM roster) AS roster_rows,
    (SELECT coalesce(NOT bool_or(is_bad), FALSE) FROM roster) AS roster_published
FROM prior_year_fines
