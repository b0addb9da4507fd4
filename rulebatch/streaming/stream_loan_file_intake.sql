-- uses: loan_file_ingest
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (status = 'skipped') AS skipped, line_count - accepted - skipped AS rejected,
    coalesce(sum(requested_amount), 0)::DECIMAL(38, 0) AS accepted_amount
FROM loan_file_ingest
GROUP BY file_name
