-- uses: username_stems, derived_usernames, employee_years
SELECT employee_id, concat(stem, old_years, if(old_years < 10, 'X', '')) AS old_username,
    username AS new_username, years_employed
FROM (SELECT *, date_sub('year', hired_on, DATE '2025-02-15') AS old_years FROM username_stems)
JOIN derived_usernames USING (employee_id)
JOIN employee_years USING (employee_id)
WHERE old_years <> years_employed
