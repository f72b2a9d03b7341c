-- uses: aged_encounters
SELECT age, gender, count(*) AS patient_count FROM aged_encounters GROUP BY ALL
