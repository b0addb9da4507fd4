WITH people AS (
    SELECT 'bank_clients' AS table_name, * FROM bank_clients
    UNION ALL BY NAME SELECT 'employees' AS table_name, * FROM employees
    UNION ALL BY NAME SELECT 'patients' AS table_name, * FROM patients
    UNION ALL BY NAME SELECT 'doctors' AS table_name, * FROM doctors
), dated(table_name, row_key, needed_on) AS (
    SELECT 'loans', [loan_id], requested_on FROM loans
    UNION ALL SELECT 'installments', [loan_id, installment_no], due_on FROM installments
    UNION ALL SELECT 'visits', [visit_id], visited_on FROM visits
    UNION ALL SELECT 'payments', [visit_id], due_on FROM payments
), person_counts AS (
    SELECT table_name, count(people.table_name) AS checked_rows,
        count(people.table_name) FILTER (concat(first_name) = '' OR concat(paternal_surname) = '')
            AS name_missing,
        count(people.table_name) FILTER (national_id IS NULL OR check_digit IS NULL) AS id_missing,
        count(*) FILTER (
            length(concat(first_name, middle_name, paternal_surname, maternal_surname)) + 3 > 50
        ) AS name_too_long,
        count(national_id) - count(DISTINCT national_id) AS key_repeated
    FROM (VALUES ('bank_clients'), ('employees'), ('patients'), ('doctors')) audited(table_name)
    LEFT JOIN people USING (table_name)
    GROUP BY table_name
), dated_counts AS (
    SELECT table_name, count(row_key) AS checked_rows,
        count(row_key) - count(needed_on) AS date_missing,
        count(row_key) - count(DISTINCT row_key) AS key_repeated
    FROM (VALUES ('loans'), ('installments'), ('visits'), ('payments')) audited(table_name)
    LEFT JOIN dated USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rule, checked_rows, violations
FROM (SELECT * FROM person_counts UNION ALL BY NAME SELECT * FROM dated_counts)
UNPIVOT (
    violations FOR rule IN (name_missing, id_missing, name_too_long, date_missing, key_repeated)
)
