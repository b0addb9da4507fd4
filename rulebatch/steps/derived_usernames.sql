-- uses: username_stems, tenure_tags
SELECT employee_id, stem || tenure_tag AS username
FROM username_stems
JOIN tenure_tags USING (employee_id)
