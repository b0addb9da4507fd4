SELECT employee_id, nullif(left(first_name, 3), '') AS name_start,
    if(length(paternal_surname) >= 3, right(paternal_surname, 3), NULL) AS surname_end
FROM employees
