SELECT DISTINCT visit_id, paid_on IS NULL OR paid_on > due_on AS was_late
FROM payments
SEMI JOIN visits USING (visit_id)
WHERE due_on BETWEEN DATE '2024-07-01' AND DATE '2025-02-28'
