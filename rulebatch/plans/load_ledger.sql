-- uses: loyalty_points, new_installments, employee_statuses, clinic_batch_run, yearly_rosters
WITH lines(job, source_rows, produced_rows, null_values, published, max_visits) AS (
    SELECT 'loyalty_points', (SELECT count(DISTINCT loan_id) FROM loans), count(*),
        count(*) - count(points), TRUE, NULL
    FROM loyalty_points
    UNION ALL
    SELECT 'installment_deferral', (SELECT count(DISTINCT request_id) FROM deferral_requests),
        count(*), count(*) - count(amount), TRUE, NULL
    FROM new_installments
    UNION ALL
    SELECT 'employee_credentials', (SELECT count(*) FROM employees), count(*), 0,
        count(*) = (SELECT count(*) FROM employees), NULL
    FROM employee_statuses
    UNION ALL
    SELECT 'late_payment_fines', (SELECT count(DISTINCT visit_id) FROM payments), fine_rows,
        null_fines, fines_published, NULL
    FROM clinic_batch_run
    UNION ALL
    SELECT 'community_service_roster', (SELECT count(*) FROM doctors), roster_rows,
        (SELECT count(*) - count(destination) FROM yearly_rosters WHERE visit_year = 2024),
        roster_published, max_visits
    FROM clinic_batch_run
)
SELECT job, DATE '2025-03-15' AS as_of, source_rows, produced_rows, null_values, published,
    if(published, produced_rows, 0) AS loaded_rows, max_visits
FROM lines
