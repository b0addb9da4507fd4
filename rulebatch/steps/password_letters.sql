SELECT employee_id,
    lower(concat(CASE
        WHEN status_code IN (10, 60) THEN concat(surname[1], surname[2])
        WHEN status_code IN (20, 30) THEN concat(surname[1], surname[-1])
        WHEN status_code = 40 THEN concat(surname[-3], surname[-2])
        WHEN status_code = 50 THEN surname[-1]
    END)) AS letters
FROM (SELECT *, string_split(paternal_surname, '') AS surname FROM employees)
