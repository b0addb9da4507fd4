-- uses: unique_payments, unique_visits
SELECT specialty_code, year(paid_on) AS paid_year, list_sort(list(paid_on - due_on)) AS delays
FROM unique_payments
JOIN unique_visits USING (visit_id)
WHERE paid_on > due_on AND specialty_code IS NOT NULL
GROUP BY specialty_code, paid_year
