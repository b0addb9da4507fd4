SELECT count(employee_id) AS employees FROM employees
