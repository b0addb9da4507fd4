-- uses: prior_year_fines, yearly_rosters
WITH entries AS (
    SELECT 'late_payments' AS target, visit_id AS row_id, due_on, NULL AS unit_name, paternal_surname
    FROM prior_year_fines
    UNION ALL
    SELECT 'service_roster', national_id, NULL, unit_name, paternal_surname
    FROM yearly_rosters
    WHERE visit_year = 2024
)
-- A sort key holds the primary weights up to its first byte of value 1.
SELECT target, row_id,
    row_number() OVER (
        PARTITION BY target
        ORDER BY due_on,
            regexp_extract(icu_sort_key(unit_name, 'es'), '^((?:..)*?)01', 1) NULLS LAST,
            regexp_extract(icu_sort_key(paternal_surname, 'es'), '^((?:..)*?)01', 1) NULLS LAST,
            row_id
    ) AS entry_no,
    paternal_surname
FROM entries
