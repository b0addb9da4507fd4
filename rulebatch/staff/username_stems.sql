SELECT employee_id, hired_on,
    concat(
        lower(code_name[1]), first_name[1:3], nullif(length(first_name), 0), '*', salary % 10,
        check_digit
    ) AS stem
FROM employees
JOIN code_lists ON list_name = 'marital_status' AND code = status_code
