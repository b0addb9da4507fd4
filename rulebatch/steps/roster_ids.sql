-- uses: yearly_rosters
SELECT roster_id, unit_name, paternal_surname, national_id
FROM yearly_rosters
WHERE visit_year = 2024
