WITH RECURSIVE folded AS (
    SELECT national_id, born_on,
        list_transform(
            [first_name, middle_name, paternal_surname, maternal_surname],
            lambda x: nullif(trim(lower(x), ' '), '')
        ) AS parts
    FROM patients
), links AS (
    SELECT a.national_id AS one, b.national_id AS other
    FROM folded a
    JOIN folded b USING (born_on)
    WHERE len(list_filter([1, 2, 3, 4], lambda i: a.parts[i] = b.parts[i])) >= 3
), reached AS (
    SELECT national_id, national_id AS relative_id FROM patients
    UNION
    SELECT national_id, other FROM reached JOIN links ON one = relative_id
)
SELECT national_id, min(relative_id) AS person_id, count(*) AS record_count
FROM reached
GROUP BY national_id
