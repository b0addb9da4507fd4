-- uses: load_ledger
SELECT as_of, s.source_rows AS employees, s.loaded_rows AS loaded_credentials,
    f.source_rows AS payments, f.loaded_rows AS loaded_fines, f.null_values AS null_fines,
    r.source_rows AS doctors, r.loaded_rows AS loaded_postings, r.null_values AS null_destinations,
    r.max_visits
FROM (FROM load_ledger WHERE job = 'employee_credentials') s
JOIN (FROM load_ledger WHERE job = 'late_payment_fines') f USING (as_of)
JOIN (FROM load_ledger WHERE job = 'community_service_roster') r USING (as_of)
