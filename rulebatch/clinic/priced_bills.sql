-- uses: unique_payments, unique_visits, visit_rates, patient_discounts
SELECT p.*, visit_id, due_on, paid_on, visited_on, v.specialty_code, code_name AS specialty_name,
    (paid_on - due_on)::INT AS days_late, daily_rate, age, age_factor,
    ((paid_on - due_on) * daily_rate * age_factor)::DECIMAL(18, 2) AS fine
FROM unique_payments
JOIN unique_visits v USING (visit_id)
JOIN visit_rates USING (visit_id)
JOIN patients p ON p.national_id = patient_id
JOIN patient_discounts d ON d.national_id = patient_id
JOIN code_lists ON list_name = 'specialty' AND code = v.specialty_code
