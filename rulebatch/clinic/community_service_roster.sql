-- uses: yearly_rosters
SELECT roster_id, unit_name, id_label, full_name, email, visit_count, destination
FROM yearly_rosters
WHERE visit_year = 2024
