-- uses: unique_loans
WITH totals AS (
    SELECT client_id, type_code,
        sum(coalesce(requested_amount, 0)) FILTER (year(requested_on) = 2023) AS earlier,
        sum(coalesce(requested_amount, 0)) FILTER (year(requested_on) = 2024) AS later
    FROM bank_clients
    LEFT JOIN unique_loans USING (client_id)
    GROUP BY ALL
)
SELECT type_code,
    CASE WHEN earlier IS NULL THEN 'none' WHEN earlier < 1000000 THEN 'low'
        WHEN earlier <= 3000000 THEN 'middle' ELSE 'high' END AS from_tier,
    CASE WHEN later IS NULL THEN 'none' WHEN later < 1000000 THEN 'low'
        WHEN later <= 3000000 THEN 'middle' ELSE 'high' END AS to_tier,
    count(*) AS client_count,
    coalesce(sum(earlier), 0)::BIGINT AS requested_2023,
    coalesce(sum(later), 0)::BIGINT AS requested_2024
FROM totals
GROUP BY ALL
