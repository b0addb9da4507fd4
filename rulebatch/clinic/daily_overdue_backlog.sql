-- uses: unique_payments, unique_visits
WITH days AS (
    SELECT code, DATE '2024-01-01' + unnest(range(366))::INT AS backlog_on
    FROM code_lists
    WHERE list_name = 'specialty'
), bills AS (
    SELECT specialty_code, due_on, coalesce(paid_on, DATE '9999-12-31') AS open_until
    FROM unique_payments
    JOIN unique_visits USING (visit_id)
)
SELECT code AS specialty_code, backlog_on, count(due_on) AS overdue_bills,
    coalesce(sum(backlog_on - due_on), 0)::BIGINT AS overdue_days
FROM days
LEFT JOIN bills b ON b.specialty_code = code AND due_on < backlog_on AND open_until > backlog_on
GROUP BY code, backlog_on
