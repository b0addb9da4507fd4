-- uses: priced_bills
SELECT visit_id, due_on, paid_on, visited_on, national_id, born_on, specialty_name FROM priced_bills
