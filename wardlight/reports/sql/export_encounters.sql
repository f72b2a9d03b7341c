-- uses: reported_encounters
SELECT row_number() OVER (
           ORDER BY hospital_name NULLS LAST, faculty NULLS LAST, ingest_date, medical_record_id NULLS LAST,
                    patient_id NULLS LAST, doctor_name NULLS LAST, diagnosis NULLS LAST
       ) AS record_no,
       hospital_name, faculty, ingest_date, medical_record_id, patient_id, doctor_name, diagnosis
FROM reported_encounters
