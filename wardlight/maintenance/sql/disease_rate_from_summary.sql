-- uses: stored_and_landed
SELECT faculty, diagnosis, count(*) AS patient_count,
       (sum(count(*)) OVER (PARTITION BY faculty))::BIGINT AS total_patients,
       patient_count / total_patients AS disease_rate
FROM stored_and_landed
WHERE faculty IS NOT NULL AND make_date(year, month, day) BETWEEN DATE '2023-07-15' AND DATE '2024-06-12'
GROUP BY faculty, diagnosis
