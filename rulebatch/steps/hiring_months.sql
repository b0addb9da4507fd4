SELECT employee_id, year(hired_on)::INT AS hired_year, month(hired_on)::INT AS hired_month,
    hired_month::VARCHAR || hired_year AS stamp
FROM employees
