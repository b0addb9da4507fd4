-- uses: client_year_points, client_id_labels
SELECT client_id, blank_padded AS id_label,
    concat(first_name, ' ', middle_name, ' ', paternal_surname, ' ', maternal_surname) AS full_name,
    type_name, total_requested, points
FROM client_year_points
JOIN client_id_labels USING (client_id)
WHERE loan_year = 2024
