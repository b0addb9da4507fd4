SELECT coalesce(specialty_code::VARCHAR, 'all') AS specialty,
    coalesce(visit_month, visit_year, 'all') AS span, count(DISTINCT patient_id) AS patients
FROM (
    SELECT *, strftime(visited_on, '%Y') AS visit_year, strftime(visited_on, '%Y-%m') AS visit_month
    FROM visits
    WHERE patient_id IS NOT NULL AND specialty_code IS NOT NULL AND visited_on IS NOT NULL
)
GROUP BY ROLLUP (specialty_code), ROLLUP (visit_year, visit_month)
HAVING count(*) > 0
