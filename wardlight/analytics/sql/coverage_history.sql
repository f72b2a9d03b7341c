-- uses: dated_encounters
WITH cards AS (
    SELECT patient_id, ingest_date, max(subscriber_id) AS subscriber_id
    FROM dated_encounters
    WHERE patient_id IS NOT NULL AND subscriber_id <> ''
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ingest_date)
              - row_number() OVER (PARTITION BY patient_id, subscriber_id ORDER BY ingest_date) AS run
    FROM cards
)
SELECT patient_id, min(ingest_date) AS valid_from,
       lead(min(ingest_date)) OVER (PARTITION BY patient_id ORDER BY min(ingest_date)) - 1 AS valid_to,
       subscriber_id, count(*) AS visit_days
FROM runs
GROUP BY patient_id, subscriber_id, run
