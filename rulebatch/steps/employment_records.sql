SELECT employee_id, national_id, hired_on, born_on, salary FROM employees
