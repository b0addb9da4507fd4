-- uses: derived_usernames
SELECT employee_id, username, count(*) OVER same_name AS sharers,
    concat(lower(username), '.' || nullif(row_number() OVER (same_name ORDER BY employee_id), 1))
        AS login
FROM derived_usernames
WINDOW same_name AS (PARTITION BY lower(username))
