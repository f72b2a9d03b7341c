-- uses: reported_encounters
WITH named AS (
    SELECT *, list_filter(services, lambda s: s IS NOT NULL) AS names FROM reported_encounters
)
SELECT id, medical_record_id, ingest_date, room, gender,
       generate_subscripts(names, 1)::INT AS service_no, unnest(names) AS service
FROM named
UNION ALL
SELECT id, medical_record_id, ingest_date, room, gender, 1, '' FROM named WHERE len(names) = 0
UNION ALL
SELECT id, medical_record_id, ingest_date, room, gender, NULL, NULL FROM named WHERE names IS NULL
