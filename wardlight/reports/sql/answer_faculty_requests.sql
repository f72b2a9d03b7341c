-- uses: ranged_requests, dated_encounters
SELECT request_id, faculty, count(*) AS patient_count
FROM ranged_requests JOIN dated_encounters ON ingest_date BETWEEN start_date AND end_date
WHERE report = 'patients_by_faculty' AND faculty IS NOT NULL
GROUP BY ALL
