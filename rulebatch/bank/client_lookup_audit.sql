-- uses: loyalty_points
SELECT national_id, if(count(p.client_id) = 0, 'no_match', 'several_matches') AS problem,
    count(p.client_id) AS match_count, list(c.client_id ORDER BY c.client_id) AS client_ids
FROM bank_clients c
LEFT JOIN loyalty_points p ON p.client_id = c.client_id
WHERE national_id IS NOT NULL
GROUP BY national_id
HAVING count(p.client_id) <> 1
