-- uses: loyalty_points, prior_year_fines, community_service_roster
SELECT 'loyalty_points' AS job, count(*) AS row_count,
    coalesce(sum(points), 0)::DECIMAL(38, 2) AS total_value
FROM loyalty_points
UNION ALL
SELECT 'late_payment_fines', count(*), coalesce(sum(fine), 0) FROM prior_year_fines
UNION ALL
SELECT 'community_service_roster', count(*), coalesce(sum(visit_count), 0)::DECIMAL(38, 2)
FROM community_service_roster
