-- uses: ranged_requests, dated_encounters
WITH orders AS (
    SELECT ingest_date, unnest(CASE WHEN list_count(services) = 0 THEN [''] ELSE services END) AS service
    FROM dated_encounters
)
SELECT request_id, service, count(*) AS total
FROM ranged_requests JOIN orders ON ingest_date BETWEEN start_date AND end_date
WHERE report = 'service_counts' AND service IS NOT NULL
GROUP BY ALL
