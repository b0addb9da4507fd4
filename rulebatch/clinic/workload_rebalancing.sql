-- uses: listed_loads
WITH targets AS (
    SELECT *, row_number() OVER (unit ORDER BY visit_count DESC, national_id) AS place,
        count(*) OVER unit AS doctors, (sum(visit_count) OVER unit)::BIGINT AS visits
    FROM listed_loads
    WINDOW unit AS (PARTITION BY unit_code)
), single_visits AS (
    SELECT *, unnest(range(abs(excess)))
    FROM (
        SELECT *, visit_count - visits // doctors - (place <= visits % doctors)::INT AS excess
        FROM targets
    )
), lined_up AS (
    SELECT *, row_number() OVER (PARTITION BY unit_code, excess > 0 ORDER BY place) AS k
    FROM single_visits
)
SELECT a.national_id AS from_doctor, b.national_id AS to_doctor, unit_code, count(*) AS visits_moved
FROM lined_up a
JOIN lined_up b USING (unit_code, k)
WHERE a.excess > 0 AND b.excess < 0
GROUP BY ALL
