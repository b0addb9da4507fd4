-- uses: employee_statuses, password_letters
SELECT employee_id,
    concat(
        (national_id::VARCHAR)[3], year(born_on) + 2, right('00' || abs(salary::HUGEINT - 1), 3),
        letters, employee_id, '32025'
    ) AS initial_password
FROM employees
JOIN employee_statuses USING (employee_id)
JOIN password_letters USING (employee_id)
