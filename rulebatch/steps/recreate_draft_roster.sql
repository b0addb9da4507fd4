-- uses: community_service_roster
SELECT roster_id, full_name, visit_count::INT AS visit_count, destination
FROM community_service_roster
