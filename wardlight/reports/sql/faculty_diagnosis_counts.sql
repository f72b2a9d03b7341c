-- uses: reported_encounters
SELECT faculty, diagnosis, count(*) AS patient_count FROM reported_encounters GROUP BY ALL
