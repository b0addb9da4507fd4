-- uses: prior_year_fines
SELECT coalesce(specialty_code::VARCHAR, 'all') AS specialty, coalesce(band, 'all') AS age_band,
    count(*) AS payment_count, count(DISTINCT national_id) AS patient_count,
    count(*) - count(fine) AS null_fines, coalesce(sum(fine), 0) AS total_fine,
    coalesce(sum(days_late::BIGINT * daily_rate - fine), 0) AS total_discount
FROM (
    SELECT *,
        CASE
            WHEN age < 65 THEN 'under_65' WHEN age <= 70 THEN '65-70' WHEN age <= 75 THEN '71-75'
            WHEN age <= 80 THEN '76-80' WHEN age <= 85 THEN '81-85' WHEN age <= 120 THEN '86-120'
            ELSE 'unknown'
        END AS band
    FROM prior_year_fines
)
GROUP BY CUBE (specialty_code, band)
HAVING count(*) > 0
