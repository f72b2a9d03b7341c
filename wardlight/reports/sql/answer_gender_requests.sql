-- uses: ranged_requests, dated_encounters
WITH orders AS (
    SELECT ingest_date, gender, unnest(CASE WHEN list_count(services) = 0 THEN [''] ELSE services END) AS service
    FROM dated_encounters
), counts AS (
    SELECT request_id, service, gender, count(*) AS total
    FROM ranged_requests JOIN orders ON ingest_date BETWEEN start_date AND end_date
    WHERE report = 'service_by_gender' AND service IS NOT NULL AND gender IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, service, gender, coalesce(total, 0) AS total
FROM (SELECT DISTINCT request_id, service FROM counts)
JOIN (SELECT DISTINCT request_id, gender FROM counts) USING (request_id)
LEFT JOIN counts USING (request_id, service, gender)
