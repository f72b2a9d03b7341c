-- uses: total_patients, patients_by_doctor, patients_by_faculty, disease_rate_by_faculty, most_common_disease, age_group_counts, average_age_by_diagnosis, service_counts, services_by_room, service_by_gender
WITH records (report, label_1, label_2, measures, amounts) AS (
    SELECT 'total_patients', NULL::VARCHAR, NULL::VARCHAR, ['total_patients'], [total_patients::DOUBLE]
    FROM total_patients
    UNION ALL
    SELECT 'patients_by_doctor', doctor_name, NULL, ['patient_count'], [patient_count] FROM patients_by_doctor
    UNION ALL
    SELECT 'patients_by_faculty', faculty, NULL, ['patient_count'], [patient_count] FROM patients_by_faculty
    UNION ALL
    SELECT 'disease_rate_by_faculty', faculty, diagnosis, ['patient_count', 'total_patients', 'disease_rate'],
           [patient_count, total_patients, disease_rate]
    FROM disease_rate_by_faculty
    UNION ALL
    SELECT 'most_common_disease', faculty, diagnosis, ['patient_count'], [patient_count] FROM most_common_disease
    UNION ALL
    SELECT 'age_group_counts', NULL, NULL, ['children_count', 'adults_count', 'elders_count'],
           [children_count, adults_count, elders_count]
    FROM age_group_counts
    UNION ALL
    SELECT 'average_age_by_diagnosis', diagnosis, NULL, ['average_age'], [average_age]
    FROM average_age_by_diagnosis
    UNION ALL
    SELECT 'service_counts', service, NULL, ['total'], [total] FROM service_counts
    UNION ALL
    SELECT 'services_by_room', room, NULL, ['total_service'], [total_service] FROM services_by_room
    UNION ALL
    SELECT 'service_by_gender', service, NULL, ['female', 'male', 'other'], [female, male, other]
    FROM service_by_gender
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY report ORDER BY label_1 NULLS LAST, label_2 NULLS LAST) AS record_no
    FROM records
)
SELECT report, record_no, label_1, label_2, unnest(measures) AS measure, unnest(amounts) AS amount FROM numbered
