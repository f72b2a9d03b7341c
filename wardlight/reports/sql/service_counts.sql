-- uses: explode_services
SELECT service, count(*) AS total FROM explode_services WHERE service IS NOT NULL GROUP BY ALL
