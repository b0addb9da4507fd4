-- uses: unique_visits
WITH years AS (
    SELECT *, unnest([2004, 2023, 2024]) AS visit_year FROM doctors
), loads AS (
    SELECT y.*, count(visit_id) AS visit_count
    FROM years y
    LEFT JOIN unique_visits ON doctor_id = national_id AND year(visited_on) = visit_year
    GROUP BY ALL
)
SELECT *, visit_count < max(visit_count) OVER (PARTITION BY visit_year) AS below_top,
    CASE
        WHEN unit_code IN (100, 400) OR (unit_code IN (200, 700, 800, 1000) AND visit_count <= 3)
            THEN 'Servicio de Atención Primaria de Urgencia (SAPU)'
        WHEN unit_code IN (200, 300, 500, 700, 800, 900, 1000)
            THEN 'Hospitales del área de la Salud Pública'
        WHEN unit_code = 600 THEN 'Centros de Salud Familiar (CESFAM)'
    END AS destination
FROM loads
