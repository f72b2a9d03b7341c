-- uses: current_versions
WITH compared AS (
    SELECT v.id, v.medical_record_id, v.deliveries, e.year IS NOT NULL AS is_stored,
           list_filter([
               if(v.address IS DISTINCT FROM e.address, 'address', NULL),
               if(v.birth_date IS DISTINCT FROM e.birth_date, 'birth_date', NULL),
               if(v.diagnosis IS DISTINCT FROM e.diagnosis, 'diagnosis', NULL),
               if(v.doctor_name IS DISTINCT FROM e.doctor_name, 'doctor_name', NULL),
               if(v.faculty IS DISTINCT FROM e.faculty, 'faculty', NULL),
               if(v.gender IS DISTINCT FROM e.gender, 'gender', NULL),
               if(v.hospital_name IS DISTINCT FROM e.hospital_name, 'hospital_name', NULL),
               if(v.patient_id IS DISTINCT FROM e.patient_id, 'patient_id', NULL),
               if(v.patient_name IS DISTINCT FROM e.patient_name, 'patient_name', NULL),
               if(v.requester IS DISTINCT FROM e.requester, 'requester', NULL),
               if(v.room IS DISTINCT FROM e.room, 'room', NULL),
               if(v.services IS DISTINCT FROM e.services, 'services', NULL),
               if(v.subscriber_id IS DISTINCT FROM e.subscriber_id, 'subscriber_id', NULL)
           ], lambda name: name IS NOT NULL) AS differing
    FROM current_versions v LEFT JOIN encounters e USING (id, medical_record_id)
)
SELECT id, medical_record_id, deliveries, count(*) FILTER (is_stored) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'new' WHEN min(len(differing)) = 0 THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN status = 'changed'
            THEN array_to_string(list_sort(list_distinct(flatten(list(differing)))), ',') END AS changed_fields
FROM compared
GROUP BY id, medical_record_id, deliveries
