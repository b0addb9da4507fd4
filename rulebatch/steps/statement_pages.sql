-- uses: patient_fine_lists
SELECT national_id, page_no, all_fines[page_no * 100 - 99:page_no * 100] AS fines,
    len(fines) AS fine_count
FROM (
    SELECT national_id, fines AS all_fines, unnest(range(1, (fine_count + 199) // 100)) AS page_no
    FROM patient_fine_lists
)
