SELECT * FROM employees WHERE employee_id = (SELECT min(employee_id) FROM employees)
