SELECT DISTINCT * FROM loans WHERE year(requested_on) = 2024
