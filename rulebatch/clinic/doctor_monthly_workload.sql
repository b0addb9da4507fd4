-- uses: unique_visits
WITH months AS (
    SELECT national_id, unit_code, make_date(2024, unnest(range(1, 13)), 1) AS month_start
    FROM doctors
), counted AS (
    SELECT national_id AS doctor_id, month_start, unit_code,
        count(*) FILTER (visited_on >= month_start) AS visit_count,
        count(visit_id) AS trailing_visits
    FROM months
    LEFT JOIN unique_visits v
        ON v.doctor_id = national_id
        AND date_diff('month', visited_on, month_start) BETWEEN 0 AND 11
    GROUP BY national_id, month_start, unit_code
)
SELECT *,
    CASE WHEN unit_code IS NOT NULL
        THEN rank() OVER (PARTITION BY unit_code, month_start ORDER BY trailing_visits DESC)
    END AS unit_rank
FROM counted
