-- uses: landed_encounters, dated_encounters
SELECT delivery.line_id, delivery.bundle_no, patient_id, delivery.day AS arrival_date,
       max(ingest_date) AS previous_date, count(DISTINCT ingest_date)::INT AS previous_days
FROM landed_encounters JOIN (SELECT DISTINCT patient_id, ingest_date FROM dated_encounters) USING (patient_id)
WHERE delivery.day - ingest_date BETWEEN 1 AND 30
GROUP BY ALL
