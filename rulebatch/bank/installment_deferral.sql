-- uses: settled_schedule, new_installments
SELECT * FROM settled_schedule
UNION ALL BY NAME
SELECT * FROM new_installments
