-- uses: dated_encounters
SELECT patient_id, count(*) AS encounter_count, min(ingest_date) AS first_date, max(ingest_date) AS last_date,
       count(DISTINCT hospital_name) AS hospital_count, sum(service_total)::BIGINT AS service_count,
       first(patient_name ORDER BY ingest_date DESC, patient_name DESC) FILTER (patient_name <> '') AS patient_name,
       first(address ORDER BY ingest_date DESC, address DESC) FILTER (address <> '') AS address,
       first(subscriber_id ORDER BY ingest_date DESC, subscriber_id DESC) FILTER (subscriber_id <> '')
           AS subscriber_id,
       first(diagnosis ORDER BY times DESC, diagnosis) FILTER (diagnosis <> '') AS main_diagnosis
FROM (SELECT *, count(*) OVER (PARTITION BY patient_id, diagnosis) AS times FROM dated_encounters)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
