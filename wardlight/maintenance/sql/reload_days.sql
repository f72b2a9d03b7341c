-- uses: stored_and_landed
SELECT year, month, day, count(*) AS row_count, count(DISTINCT patient_id) AS distinct_patients,
       coalesce(sum(list_count(services)), 0)::BIGINT AS service_count, is_landed AS replaced
FROM stored_and_landed
GROUP BY year, month, day, is_landed
QUALIFY is_landed = max(is_landed) OVER (PARTITION BY year, month, day)
