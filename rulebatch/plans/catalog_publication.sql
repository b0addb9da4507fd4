-- uses: client_year_points, installment_deferral, employee_statuses, fines_backfill, yearly_rosters
WITH runs(run_no, run_year) AS (
    VALUES (1, 2023), (2, 2024), (3, 2004)
), accepted AS (
    SELECT run_no AS loaded_in, 'late_payments' AS table_name, visit_id AS key,
        fine::DECIMAL(38, 3) AS value
    FROM runs
    JOIN fines_backfill ON paid_year = run_year
    UNION ALL
    SELECT run_no, 'service_roster', roster_id, visit_count
    FROM runs
    JOIN yearly_rosters ON visit_year = run_year
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_no)
), visible AS (
    SELECT run_no, table_name, key, value
    FROM runs
    JOIN accepted ON loaded_in <= run_no
    QUALIFY loaded_in = max(loaded_in) OVER (PARTITION BY run_no, table_name)
    UNION ALL
    SELECT run_no, 'client_points', client_id, points
    FROM runs
    JOIN client_year_points ON loan_year = 2023 OR (loan_year = 2024 AND run_no > 1)
    UNION ALL
    SELECT 1, 'schedule', loan_id, amount FROM installments
    UNION ALL
    SELECT unnest([2, 3]), 'schedule', loan_id, amount FROM installment_deferral
    UNION ALL
    SELECT unnest([1, 2, 3]), 'credentials', employee_id, 0
    FROM employee_statuses
    WHERE (SELECT count(*) FROM employee_statuses) = (SELECT count(*) FROM employees)
), lines AS (
    SELECT run_no,
        unnest(['client_points', 'schedule', 'credentials', 'late_payments', 'service_roster'])
            AS table_name
    FROM runs
)
SELECT run_no, table_name, count(key) AS row_count, count(DISTINCT key) AS key_count,
    coalesce(sum(value), 0) AS total_value
FROM lines
LEFT JOIN visible USING (run_no, table_name)
GROUP BY ALL
