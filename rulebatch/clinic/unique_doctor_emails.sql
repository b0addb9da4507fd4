-- uses: doctor_emails
SELECT national_id AS doctor_id, email,
    concat(lower(email[:-15]), '.' || nullif(row_number() OVER w, 1), email[-14:]) AS address
FROM doctor_emails
WINDOW w AS (PARTITION BY lower(email) ORDER BY national_id)
