-- uses: aged_encounters
SELECT birth_date, born::VARCHAR AS born, count(*) AS patient_count FROM aged_encounters GROUP BY ALL
