SELECT employee_id,
    concat(first_name, ' ', middle_name, ' ', paternal_surname, ' ', maternal_surname) AS full_name
FROM employees
