-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to ASCII.
WITH named AS (
    SELECT national_id, born_on,
        trim(regexp_replace(
            lower(concat_ws(' ', first_name, middle_name, paternal_surname, maternal_surname)),
            ' +', ' ', 'g'
        ), ' ') AS spelling
    FROM patients
), pairs AS (
    SELECT a.national_id AS id_a, b.national_id AS id_b, born_on, a.spelling AS x, b.spelling AS y,
        array_to_string(list_sort(list_distinct(string_split(x || y, ''))), '') AS used,
        array_to_string(list_transform(range(1, 128), lambda i: chr(i::INT)), '') AS plain
    FROM named a
    JOIN named b USING (born_on)
    WHERE a.national_id < b.national_id AND a.spelling <> '' AND b.spelling <> ''
)
SELECT id_a, id_b, born_on,
    levenshtein(translate(x, used, plain), translate(y, used, plain))::INT AS distance
FROM pairs
WHERE distance <= 2
