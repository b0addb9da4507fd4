-- uses: unique_visits, unique_payments
SELECT v.visit_id, patient_id,
    CASE WHEN paid_on IS NULL THEN 'no_payment' WHEN paid_on > due_on THEN 'late' ELSE 'on_time' END
        AS status,
    paid_on
FROM unique_visits v
LEFT JOIN unique_payments p ON p.visit_id = v.visit_id
    AND p.recorded_at BETWEEN v.recorded_at - INTERVAL 60 DAY AND v.recorded_at + INTERVAL 60 DAY
