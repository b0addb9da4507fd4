SELECT employee_id, date_sub('year', born_on, DATE '2025-03-15')::INT AS age,
    date_sub('year', hired_on, DATE '2025-03-15')::INT AS years_employed
FROM employees
