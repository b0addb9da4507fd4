-- uses: priced_bills
SELECT visit_id, national_id, paid_on, days_late, fine FROM priced_bills WHERE paid_on > due_on
