-- uses: new_installments
SELECT * FROM installments UNION ALL BY NAME SELECT * FROM new_installments
