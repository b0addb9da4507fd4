SELECT national_id,
    concat(
        left(code_name, 2), surname[-3], surname[-2],
        if(national_id >= 100, right(national_id::VARCHAR, 3), ''), '@medicocktk.cl'
    ) AS email
FROM (SELECT *, string_split(paternal_surname, '') AS surname FROM doctors)
JOIN code_lists ON list_name = 'unit' AND code = unit_code
