-- uses: unique_payments, unique_visits
WITH durations AS (
    SELECT specialty_code,
        (if(paid_on <= DATE '2025-03-15', paid_on, DATE '2025-03-15') - due_on)::INT AS days_late,
        count(*) AS bills, count(*) FILTER (paid_on <= DATE '2025-03-15') AS settled
    FROM unique_payments
    JOIN unique_visits USING (visit_id)
    WHERE specialty_code IS NOT NULL AND due_on < DATE '2025-03-15'
        AND (paid_on IS NULL OR paid_on > due_on)
    GROUP BY ALL
), risks AS (
    SELECT a.specialty_code, a.days_late, sum(b.bills)::BIGINT AS at_risk, a.settled
    FROM durations a
    JOIN durations b ON a.specialty_code = b.specialty_code AND b.days_late >= a.days_late
    WHERE a.settled > 0
    GROUP BY ALL
)
SELECT *,
    product(1 - settled / at_risk) OVER (PARTITION BY specialty_code ORDER BY days_late)
        AS still_unpaid
FROM risks
