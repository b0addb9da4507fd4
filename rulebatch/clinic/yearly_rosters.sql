-- uses: doctor_years, doctor_emails
SELECT visit_year, national_id, unit_code, paternal_surname,
    row_number() OVER (
        PARTITION BY visit_year
        ORDER BY code_name NULLS LAST, paternal_surname NULLS LAST, national_id
    ) AS roster_id,
    code_name AS unit_name,
    concat(
        ' ', if(national_id < 10000000, '0', ''),
        replace(format('{:,}', national_id // 1000000), ',', '.'),
        printf('.%03d.%03d-', national_id // 1000 % 1000, national_id % 1000), check_digit
    ) AS id_label,
    concat(first_name, ' ', middle_name, ' ', paternal_surname, ' ', maternal_surname) AS full_name,
    email, visit_count, destination,
    unit_name IS NULL OR destination IS NULL OR length(id_label) > 15
        OR greatest(length(unit_name), length(full_name)) > 50 AS is_bad
FROM doctor_years
JOIN doctor_emails USING (national_id)
JOIN code_lists ON list_name = 'unit' AND code = unit_code
WHERE below_top
