-- uses: patients_by_faculty
SELECT faculty, patient_count AS total_patients FROM patients_by_faculty
