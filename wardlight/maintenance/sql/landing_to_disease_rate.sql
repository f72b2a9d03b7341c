-- uses: landed_encounters
SELECT faculty, diagnosis, count(*) AS patient_count,
       (sum(count(*)) OVER (PARTITION BY faculty))::BIGINT AS total_patients,
       patient_count / total_patients AS disease_rate
FROM landed_encounters
WHERE faculty IS NOT NULL AND delivery.day BETWEEN DATE '2024-05-31' AND DATE '2024-06-12'
GROUP BY faculty, diagnosis
