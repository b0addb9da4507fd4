-- uses: priced_bills
SELECT visit_id, year(paid_on)::INT AS paid_year, national_id, days_late,
    (days_late::BIGINT * daily_rate * CASE
        WHEN age_then < 65 THEN 1 WHEN age_then <= 70 THEN 0.98 WHEN age_then <= 75 THEN 0.95
        WHEN age_then <= 80 THEN 0.92 WHEN age_then <= 85 THEN 0.90 WHEN age_then <= 120 THEN 0.80
    END)::DECIMAL(18, 2) AS fine
FROM (
    SELECT *, date_sub('year', born_on, make_date(year(paid_on) + 1, 3, 15)) AS age_then
    FROM priced_bills
    WHERE paid_on > due_on AND year(paid_on) < 2025
)
