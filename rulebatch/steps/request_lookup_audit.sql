SELECT r.loan_id, count(l.loan_id) AS match_count,
    if(match_count = 0, 'no_match', 'several_matches') AS problem
FROM (SELECT DISTINCT loan_id FROM deferral_requests WHERE loan_id IS NOT NULL) r
LEFT JOIN loans l ON l.loan_id = r.loan_id
GROUP BY r.loan_id
HAVING match_count <> 1
