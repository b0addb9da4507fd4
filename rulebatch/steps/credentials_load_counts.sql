-- uses: employee_statuses
SELECT (SELECT count(*) FROM employees) AS source_rows, count(*) AS produced_rows,
    count(*) AS written_rows, count(*) = (SELECT count(*) FROM employees) AS published
FROM employee_statuses
