-- uses: unique_visits, unique_payments
WITH gaps AS (
    SELECT *,
        visited_on - lag(visited_on) OVER (PARTITION BY patient_id ORDER BY visited_on) AS gap
    FROM unique_visits
    WHERE patient_id IS NOT NULL AND visited_on IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id ORDER BY visited_on) AS episode
    FROM gaps
)
SELECT patient_id, min(visited_on) AS started_on, max(visited_on) AS ended_on,
    count(*) AS visit_count, count(DISTINCT doctor_id) AS doctor_count,
    count(*) FILTER (paid_on > due_on) AS late_bills
FROM numbered
LEFT JOIN unique_payments USING (visit_id)
GROUP BY patient_id, episode
