SELECT key_column, key_value, count(*) AS row_count
FROM visits UNPIVOT (key_value FOR key_column IN (doctor_id, patient_id))
GROUP BY key_column, key_value
QUALIFY count(*) >= 0.005 * sum(count(*)) OVER (PARTITION BY key_column)
