-- uses: append_encounters
SELECT patient_id AS patient, doctor_name AS doctor, year, month, day
FROM append_encounters
WHERE make_date(year, month, day) BETWEEN DATE '2024-05-31' AND DATE '2024-06-12'
