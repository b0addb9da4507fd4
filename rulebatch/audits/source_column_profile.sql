WITH totals AS (
    SELECT 'loans' AS table_name, count(*) AS row_count,
        {'filled': count(COLUMNS(*)), 'distinct_values': count(DISTINCT COLUMNS(*)),
         'lowest': min(COLUMNS(*))::VARCHAR, 'highest': max(COLUMNS(*))::VARCHAR}
    FROM (SELECT * EXCLUDE recorded_at FROM loans)
    UNION ALL BY NAME
    SELECT 'installments' AS table_name, count(*) AS row_count,
        {'filled': count(COLUMNS(*)), 'distinct_values': count(DISTINCT COLUMNS(*)),
         'lowest': min(COLUMNS(*))::VARCHAR, 'highest': max(COLUMNS(*))::VARCHAR}
    FROM (SELECT * EXCLUDE (amount, paid_amount) FROM installments)
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, count(*) AS row_count,
        {'filled': count(COLUMNS(*)), 'distinct_values': count(DISTINCT COLUMNS(*)),
         'lowest': min(COLUMNS(*))::VARCHAR, 'highest': max(COLUMNS(*))::VARCHAR}
    FROM (SELECT employee_id, national_id, hired_on, born_on, salary, status_code FROM employees)
    UNION ALL BY NAME
    SELECT 'visits' AS table_name, count(*) AS row_count,
        {'filled': count(COLUMNS(*)), 'distinct_values': count(DISTINCT COLUMNS(*)),
         'lowest': min(COLUMNS(*))::VARCHAR, 'highest': max(COLUMNS(*))::VARCHAR}
    FROM (SELECT * EXCLUDE recorded_at FROM visits)
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count,
        {'filled': count(COLUMNS(*)), 'distinct_values': count(DISTINCT COLUMNS(*)),
         'lowest': min(COLUMNS(*))::VARCHAR, 'highest': max(COLUMNS(*))::VARCHAR}
    FROM (SELECT * EXCLUDE recorded_at FROM payments)
)
SELECT table_name, column_name, row_count, unnest(profile)
FROM totals UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
