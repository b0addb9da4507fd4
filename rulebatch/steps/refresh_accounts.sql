-- uses: derived_usernames
SELECT * FROM derived_usernames
