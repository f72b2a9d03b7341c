-- uses: ranged_requests, dated_encounters
SELECT request_id, room, sum(greatest(service_total, 1))::BIGINT AS total_service
FROM ranged_requests JOIN dated_encounters ON ingest_date BETWEEN start_date AND end_date
WHERE report = 'services_by_room' AND room IS NOT NULL
GROUP BY ALL
