-- uses: priced_bills
SELECT *,
    concat(first_name, ' ', middle_name, ' ', paternal_surname, ' ', maternal_surname) AS full_name
FROM priced_bills
WHERE paid_on > due_on AND year(paid_on) = 2024
