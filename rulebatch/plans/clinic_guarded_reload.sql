-- uses: priced_bills, yearly_rosters
WITH runs(run_no, run_year, email_domain) AS (
    VALUES (1, 2023, 'medicocktk.cl'), (2, 2004, 'medicocktk.cl'), (3, 2024, 'staff.clinic.example')
), produced AS (
    SELECT run_no, 'late_payments' AS target, count(visit_id) AS produced_rows, 0 AS bad_rows
    FROM runs
    LEFT JOIN priced_bills ON year(paid_on) = run_year AND paid_on > due_on
    GROUP BY run_no
    UNION ALL
    SELECT run_no, 'service_roster', count(roster_id),
        count(*) FILTER (is_bad OR length(replace(email, 'medicocktk.cl', email_domain)) > 25)
    FROM runs
    LEFT JOIN yearly_rosters ON visit_year = run_year
    GROUP BY run_no
), judged AS (
    SELECT *,
        CASE WHEN produced_rows = 0 THEN 'empty' WHEN bad_rows > 0 THEN 'violations'
            ELSE 'published' END AS outcome
    FROM produced
)
SELECT *,
    coalesce(
        last_value(if(outcome = 'published', produced_rows, NULL) IGNORE NULLS)
            OVER (PARTITION BY target ORDER BY run_no),
        0
    ) AS target_rows
FROM judged
