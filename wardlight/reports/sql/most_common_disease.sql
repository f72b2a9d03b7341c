-- uses: faculty_diagnosis_counts
SELECT * FROM faculty_diagnosis_counts
WHERE faculty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY faculty ORDER BY patient_count DESC, diagnosis NULLS LAST) = 1
