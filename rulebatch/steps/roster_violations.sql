-- uses: community_service_roster
WITH counts AS (
    SELECT count(*) AS checked_rows,
        count(*) - count(roster_id) AS roster_id_missing,
        count(*) - count(unit_name) AS unit_name_missing,
        count(*) - count(id_label) AS id_label_missing,
        count(*) - count(full_name) AS full_name_missing,
        count(*) - count(email) AS email_missing,
        count(*) - count(visit_count) AS visit_count_missing,
        count(*) - count(destination) AS destination_missing,
        count(*) FILTER (length(unit_name) > 50) AS unit_name_too_long,
        count(*) FILTER (length(id_label) > 15) AS id_label_too_long,
        count(*) FILTER (length(full_name) > 50) AS full_name_too_long,
        count(*) FILTER (length(email) > 25) AS email_too_long,
        count(*) FILTER (length(destination) > 50) AS destination_too_long,
        count(roster_id) - count(DISTINCT roster_id) AS key_repeated
    FROM community_service_roster
)
SELECT rule, checked_rows, violations
FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE checked_rows)))
