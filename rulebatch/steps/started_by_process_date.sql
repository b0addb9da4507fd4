SELECT employee_id, DATE '2025-03-15' AS as_of, hired_on <= as_of AS started FROM employees
