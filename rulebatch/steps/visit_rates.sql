WITH rates(specialty_code, daily_rate) AS (
    VALUES (100, 1200), (200, 1300), (300, 1200), (400, 1700), (500, 1900), (600, 1900),
        (700, 1100), (900, 1700), (1100, 2000), (1400, 2300), (1800, 2300)
)
SELECT DISTINCT visit_id, specialty_code, daily_rate
FROM visits
LEFT JOIN rates USING (specialty_code)
