-- uses: ranged_requests, dated_encounters
SELECT request_id, faculty, diagnosis, count(*) AS patient_count
FROM ranged_requests JOIN dated_encounters ON ingest_date BETWEEN start_date AND end_date
WHERE report = 'most_common_disease' AND faculty IS NOT NULL
GROUP BY request_id, faculty, diagnosis
QUALIFY row_number() OVER (PARTITION BY request_id, faculty ORDER BY count(*) DESC, diagnosis NULLS LAST) = 1
