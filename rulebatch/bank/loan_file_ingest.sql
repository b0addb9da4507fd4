WITH fields AS (
    SELECT line_id, file_name,
        list_transform(
            string_split(line_text, ';'), lambda x: nullif(trim(x, ' ' || chr(9) || chr(13)), '')
        ) AS f
    FROM loan_file_lines
), judged AS (
    SELECT *, try_strptime(f[3], '%d/%m/%Y')::DATE AS parsed_on,
        CASE
            WHEN f IS NULL OR (len(f) = 1 AND f[1] IS NULL) OR f[1] = 'loan_id' THEN 'skipped'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN f[1] IS NULL THEN 'missing_key'
            WHEN NOT regexp_full_match(f[1], '-?[0-9]{1,18}')
                OR NOT regexp_full_match(f[2], '-?[0-9]{1,18}')
                OR NOT regexp_full_match(f[4], '-?[0-9]{1,18}')
                OR NOT regexp_full_match(f[5], '-?[0-9]{1,9}') THEN 'bad_number'
            WHEN f[3] IS NULL THEN 'ok'
            WHEN regexp_full_match(f[3], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                AND year(parsed_on) >= 1900 THEN 'ok'
            ELSE 'bad_date'
        END AS status
    FROM fields
)
SELECT line_id, file_name, status,
    if(status = 'ok', try_cast(f[1] AS BIGINT), NULL) AS loan_id,
    if(status = 'ok', try_cast(f[2] AS BIGINT), NULL) AS client_id,
    if(status = 'ok', parsed_on, NULL) AS requested_on,
    if(status = 'ok', try_cast(f[4] AS BIGINT), NULL) AS requested_amount,
    if(status = 'ok', try_cast(f[5] AS INT), NULL) AS product_code
FROM judged
