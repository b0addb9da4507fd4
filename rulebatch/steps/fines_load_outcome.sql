-- uses: prior_year_fines
SELECT count(*) AS produced_rows, if(count(*) > 0, 'published', 'empty') AS outcome,
    count(*) AS target_rows
FROM prior_year_fines
