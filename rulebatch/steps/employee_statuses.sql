SELECT employee_id, status_code, code_name AS status_name
FROM employees
JOIN code_lists ON list_name = 'marital_status' AND code = status_code
