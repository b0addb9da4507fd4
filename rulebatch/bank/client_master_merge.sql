-- uses: unique_loans, loyalty_points
WITH types AS (
    SELECT code, code_name FROM code_lists WHERE list_name = 'client_type'
), members AS (
    SELECT c.*, points, code IS NULL AS is_unlisted,
        if(national_id IS NULL, client_id, min(client_id) OVER (PARTITION BY national_id))
            AS survivor
    FROM bank_clients c
    LEFT JOIN loyalty_points USING (client_id)
    LEFT JOIN types ON code = type_code
), merged AS (
    SELECT survivor, min(national_id) AS national_id,
        first(check_digit ORDER BY replace(concat(check_digit), ' ', '') = '', client_id) AS check_digit,
        first(first_name ORDER BY replace(concat(first_name), ' ', '') = '', client_id) AS first_name,
        first(middle_name ORDER BY replace(concat(middle_name), ' ', '') = '', client_id) AS middle_name,
        first(paternal_surname ORDER BY replace(concat(paternal_surname), ' ', '') = '', client_id)
            AS paternal_surname,
        first(maternal_surname ORDER BY replace(concat(maternal_surname), ' ', '') = '', client_id)
            AS maternal_surname,
        first(type_code ORDER BY is_unlisted, client_id) AS type_code,
        count(*) AS record_count, sum(points)::BIGINT AS points_before
    FROM members
    GROUP BY survivor
), borrowed AS (
    SELECT survivor, count(*) FILTER (client_id <> survivor) AS moved,
        sum(requested_amount) FILTER (year(requested_on) = 2024)::BIGINT AS total
    FROM unique_loans
    JOIN members USING (client_id)
    GROUP BY survivor
)
SELECT survivor AS client_id, merged.* EXCLUDE (survivor, points_before),
    coalesce(moved, 0) AS moved_loans, points_before,
    total // 100000 * CASE
        WHEN code IS NULL THEN NULL
        WHEN code_name IS DISTINCT FROM 'Trabajadores independientes' THEN 1200
        WHEN total < 1000000 THEN 1300
        WHEN total <= 3000000 THEN 1500
        ELSE 1750
    END AS points_after
FROM merged
LEFT JOIN borrowed USING (survivor)
LEFT JOIN types ON code = type_code
