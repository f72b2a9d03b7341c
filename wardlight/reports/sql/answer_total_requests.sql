-- uses: ranged_requests, dated_encounters
WITH daily AS (SELECT ingest_date, count(*) AS n FROM dated_encounters GROUP BY ALL)
SELECT request_id, start_date, end_date, coalesce(sum(n), 0)::BIGINT AS total_patients
FROM ranged_requests LEFT JOIN daily ON ingest_date BETWEEN start_date AND end_date
WHERE report = 'total_patients' AND start_date <= end_date
GROUP BY ALL
