-- uses: employee_names, derived_usernames, derived_passwords
SELECT employee_id, national_id, check_digit, full_name, username, initial_password
FROM employees
JOIN employee_names USING (employee_id)
JOIN derived_usernames USING (employee_id)
JOIN derived_passwords USING (employee_id)
