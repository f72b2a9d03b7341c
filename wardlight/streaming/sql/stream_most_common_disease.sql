-- uses: landed_encounters
SELECT faculty, diagnosis, count(*) AS patient_count,
       (sum(count(*)) OVER (PARTITION BY faculty))::BIGINT AS total_patients,
       patient_count / total_patients AS disease_rate
FROM landed_encounters
WHERE faculty IS NOT NULL
GROUP BY faculty, diagnosis
QUALIFY row_number() OVER (PARTITION BY faculty ORDER BY count(*) DESC, diagnosis NULLS LAST) = 1
