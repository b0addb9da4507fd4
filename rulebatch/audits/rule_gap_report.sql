-- uses: applied_requests, prior_year_fines, employee_statuses, yearly_rosters
WITH gaps(rule, input_value) AS (
    SELECT 'deferral_factor', product_code FROM applied_requests
    WHERE rows_added > 0 AND factor IS NULL
    UNION ALL
    SELECT 'daily_rate', specialty_code FROM prior_year_fines WHERE daily_rate IS NULL
    UNION ALL
    SELECT 'age_factor', age FROM prior_year_fines WHERE age_factor IS NULL
    UNION ALL
    SELECT 'surname_letters', status_code FROM employee_statuses
    WHERE status_code NOT IN (10, 20, 30, 40, 50, 60)
    UNION ALL
    SELECT 'destination', unit_code FROM yearly_rosters
    WHERE visit_year = 2024 AND destination IS NULL
)
SELECT rule, input_value, count(*) AS affected_rows FROM gaps GROUP BY ALL
