-- uses: aged_encounters
SELECT faculty, age_band, count(*) AS patient_count FROM aged_encounters GROUP BY ALL
