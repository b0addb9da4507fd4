SELECT DISTINCT visit_id, due_on, paid_on FROM payments WHERE paid_on > due_on
