-- uses: unique_visits
WITH RECURSIVE handoffs AS (
    SELECT lag(doctor_id) OVER (PARTITION BY patient_id ORDER BY visited_on, visit_id) AS giver,
        doctor_id AS taker
    FROM unique_visits
    JOIN doctors ON national_id = doctor_id
    WHERE patient_id IS NOT NULL AND visited_on IS NOT NULL
    QUALIFY giver <> taker
), nodes AS (
    SELECT national_id AS doctor_id, count(*) OVER () AS n,
        (SELECT count(*) FROM handoffs WHERE taker = national_id) AS handoffs_in,
        (SELECT count(*) FROM handoffs WHERE giver = national_id) AS handoffs_out
    FROM doctors
), scores AS (
    SELECT *, 0 AS pass, 1 / n AS score FROM nodes
    UNION ALL
    SELECT doctor_id, n, handoffs_in, handoffs_out, pass + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(handoffs_out = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT taker, sum(score / handoffs_out) AS received
        FROM handoffs
        JOIN scores ON doctor_id = giver
        GROUP BY taker
    ) ON taker = doctor_id
    WHERE pass < 20
)
SELECT doctor_id, handoffs_in, handoffs_out, score FROM scores WHERE pass = 20
