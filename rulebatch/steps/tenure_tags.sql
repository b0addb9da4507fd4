-- uses: employee_years
SELECT employee_id, concat(years_employed, if(years_employed < 10, 'X', '')) AS tenure_tag
FROM employee_years
