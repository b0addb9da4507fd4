-- uses: late_bills
SELECT visit_id, (paid_on - due_on)::INT AS days_late FROM late_bills
