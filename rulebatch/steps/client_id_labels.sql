SELECT client_id,
    concat(printf('%12s', replace(format('{:,}', national_id), ',', '.')), '-', check_digit)
        AS blank_padded,
    concat(
        if(national_id < 10000000, ' 0', ' ')
            || replace(format('{:,}', national_id // 1000000), ',', '.')
            || printf('.%03d.%03d', national_id // 1000 % 1000, national_id % 1000),
        '-', check_digit
    ) AS zero_padded
FROM bank_clients
