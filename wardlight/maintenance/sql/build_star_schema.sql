-- uses: dated_encounters
WITH mentions AS (
    SELECT 'patient' AS dimension, patient_id AS value, ingest_date FROM dated_encounters
    UNION ALL SELECT 'doctor', unnest([doctor_name, requester]), ingest_date FROM dated_encounters
    UNION ALL SELECT 'diagnosis', diagnosis, ingest_date FROM dated_encounters
    UNION ALL SELECT 'service', unnest(services), ingest_date FROM dated_encounters
), members AS (
    SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY min(ingest_date), value) AS number
    FROM mentions
    WHERE value IS NOT NULL
    GROUP BY dimension, value
), places AS (
    SELECT [hospital_name, faculty, room] AS place,
           row_number() OVER (ORDER BY min(ingest_date), hospital_name NULLS LAST, faculty NULLS LAST, room NULLS LAST)
               AS place_key
    FROM dated_encounters
    GROUP BY hospital_name, faculty, room
), listed AS (
    SELECT *, (SELECT list(value ORDER BY number) FROM members WHERE dimension = 'service') AS all_services
    FROM dated_encounters
)
SELECT id, medical_record_id, ingest_date,
       coalesce((SELECT number FROM members WHERE dimension = 'patient' AND value = patient_id), 0) AS patient_key,
       coalesce((SELECT number FROM members WHERE dimension = 'doctor' AND value = doctor_name), 0) AS doctor_key,
       coalesce((SELECT number FROM members WHERE dimension = 'doctor' AND value = requester), 0) AS requester_key,
       coalesce((SELECT number FROM members WHERE dimension = 'diagnosis' AND value = diagnosis), 0) AS diagnosis_key,
       place_key,
       array_to_string([coalesce(list_position(all_services, s), 0) FOR s IN services], '|') AS service_keys
FROM listed JOIN places ON place IS NOT DISTINCT FROM [hospital_name, faculty, room]
