-- uses: doctor_years
SELECT national_id AS doctor_id,
    CASE WHEN NOT a.below_top THEN 'added' WHEN NOT b.below_top THEN 'removed' ELSE 'moved' END
        AS change_kind,
    a.visit_count AS old_visits, b.visit_count AS new_visits,
    if(a.below_top, a.destination, NULL) AS old_destination,
    if(b.below_top, b.destination, NULL) AS new_destination
FROM doctor_years a
JOIN doctor_years b USING (national_id)
JOIN code_lists ON list_name = 'unit' AND code = a.unit_code
WHERE a.visit_year = 2023 AND b.visit_year = 2024
    AND (a.below_top <> b.below_top OR old_destination IS DISTINCT FROM new_destination)
