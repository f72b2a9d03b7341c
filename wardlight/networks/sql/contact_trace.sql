-- uses: dated_encounters
WITH known AS (SELECT * FROM dated_encounters WHERE patient_id <> 'P-WALKIN'),
meetings AS (
    SELECT DISTINCT a.patient_id AS source, b.patient_id AS contact, ingest_date
    FROM known a JOIN known b USING (hospital_name, room, ingest_date)
    WHERE hospital_name <> '' AND room <> ''
), ring_0 AS (
    SELECT patient_id, 0 AS ring, min(ingest_date) AS exposed_on, NULL::VARCHAR AS source_patient
    FROM known
    WHERE diagnosis = 'Quorvane fever'
    GROUP BY patient_id
), up_to_1 AS (
    FROM ring_0
    UNION ALL
    SELECT contact, 1, min(ingest_date), first(source ORDER BY ingest_date, source)
    FROM meetings JOIN ring_0 ON source = patient_id AND ingest_date - exposed_on BETWEEN 0 AND 14
    WHERE contact NOT IN (SELECT patient_id FROM ring_0)
    GROUP BY contact
), up_to_2 AS (
    FROM up_to_1
    UNION ALL
    SELECT contact, 2, min(ingest_date), first(source ORDER BY ingest_date, source)
    FROM meetings JOIN up_to_1 ON source = patient_id AND ingest_date - exposed_on BETWEEN 0 AND 14
    WHERE ring = 1 AND contact NOT IN (SELECT patient_id FROM up_to_1)
    GROUP BY contact
)
FROM up_to_2
UNION ALL
SELECT contact, 3, min(ingest_date), first(source ORDER BY ingest_date, source)
FROM meetings JOIN up_to_2 ON source = patient_id AND ingest_date - exposed_on BETWEEN 0 AND 14
WHERE ring = 2 AND contact NOT IN (SELECT patient_id FROM up_to_2)
GROUP BY contact
