SELECT employee_id, nullif((national_id::VARCHAR)[3], '') AS third_id_digit,
    salary % 10 AS salary_remainder, printf('%03d', abs(salary % 1000)) AS salary_digits
FROM employees
