-- uses: explode_services
SELECT room, count(*) AS total_service FROM explode_services WHERE room IS NOT NULL GROUP BY ALL
