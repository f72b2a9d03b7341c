-- uses: faculty_diagnosis_counts
SELECT *, (sum(patient_count) OVER (PARTITION BY faculty))::BIGINT AS total_patients
FROM faculty_diagnosis_counts
WHERE faculty IS NOT NULL
