-- uses: explode_services
SELECT service,
       count(*) FILTER (gender = 'female') AS female,
       count(*) FILTER (gender = 'male') AS male,
       count(*) FILTER (gender = 'other') AS other
FROM explode_services
WHERE service IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
