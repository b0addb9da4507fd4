-- uses: loyalty_points, installment_deferral
SELECT 'loyalty_points' AS job, 0::BIGINT AS rows_before, count(*) AS rows_after,
    coalesce(sum(points), 0)::DECIMAL(38, 3) AS total_value, count(*) - count(points) AS null_values
FROM loyalty_points
UNION ALL
SELECT 'installment_deferral', (SELECT count(*) FROM installments), count(*),
    coalesce(sum(amount), 0), count(*) - count(amount)
FROM installment_deferral
