-- uses: reported_encounters
SELECT * EXCLUDE (ingest_date, service_total)
         REPLACE (array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services)
FROM reported_encounters
