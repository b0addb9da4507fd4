SELECT DISTINCT * FROM loans
