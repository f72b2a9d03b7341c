-- uses: reported_encounters
SELECT faculty, count(*) AS patient_count FROM reported_encounters WHERE faculty IS NOT NULL GROUP BY ALL
