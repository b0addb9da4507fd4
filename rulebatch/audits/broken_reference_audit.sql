-- uses: unique_loans, unique_requests, unique_visits, unique_payments
WITH codes AS (
    SELECT list_name || code AS listed FROM code_lists
), pointers(reference, pointer, is_known) AS (
    SELECT 'loans.client_id', client_id, client_id IN (SELECT client_id FROM bank_clients)
    FROM unique_loans
    UNION ALL
    SELECT 'installments.loan_id', loan_id, loan_id IN (SELECT loan_id FROM loans)
    FROM installments
    UNION ALL
    SELECT 'installment_postings.loan_id', loan_id, loan_id IN (SELECT loan_id FROM loans)
    FROM (SELECT DISTINCT * FROM installment_postings)
    UNION ALL
    SELECT 'deferral_requests.loan_id', loan_id, loan_id IN (SELECT loan_id FROM loans)
    FROM unique_requests
    UNION ALL
    SELECT 'payments.visit_id', visit_id, visit_id IN (SELECT visit_id FROM visits)
    FROM unique_payments
    UNION ALL
    SELECT 'visits.patient_id', patient_id, patient_id IN (SELECT national_id FROM patients)
    FROM unique_visits
    UNION ALL
    SELECT 'visits.doctor_id', doctor_id, doctor_id IN (SELECT national_id FROM doctors)
    FROM unique_visits
    UNION ALL
    SELECT 'bank_clients.type_code', type_code, 'client_type' || type_code IN (FROM codes)
    FROM bank_clients
    UNION ALL
    SELECT 'employees.status_code', status_code, 'marital_status' || status_code IN (FROM codes)
    FROM employees
    UNION ALL
    SELECT 'visits.specialty_code', specialty_code, 'specialty' || specialty_code IN (FROM codes)
    FROM unique_visits
    UNION ALL
    SELECT 'doctors.unit_code', unit_code, 'unit' || unit_code IN (FROM codes)
    FROM doctors
), audited AS (
    SELECT unnest([
        'loans.client_id', 'installments.loan_id', 'deferral_requests.loan_id', 'payments.visit_id',
        'visits.patient_id', 'visits.doctor_id', 'bank_clients.type_code', 'employees.status_code',
        'visits.specialty_code', 'doctors.unit_code', 'installment_postings.loan_id'
    ]) AS reference
)
SELECT reference, count(p.reference) AS checked_rows,
    count(p.reference) - count(pointer) AS null_rows,
    count(pointer) FILTER (NOT is_known) AS unmatched_rows,
    count(DISTINCT pointer) FILTER (NOT is_known) AS unmatched_values
FROM audited
LEFT JOIN pointers p USING (reference)
GROUP BY reference
