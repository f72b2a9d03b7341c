-- uses: stored_and_landed
SELECT year, month, day, count(*) AS row_count, count(DISTINCT patient_id) AS distinct_patients,
       coalesce(sum(list_count(services)), 0)::BIGINT AS service_count
FROM stored_and_landed
GROUP BY ALL
