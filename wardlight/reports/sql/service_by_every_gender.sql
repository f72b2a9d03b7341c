-- uses: explode_services
WITH counts AS (
    SELECT service, gender, count(*) AS total
    FROM explode_services
    WHERE service IS NOT NULL AND gender IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT service, unnest((SELECT list(DISTINCT gender) FROM counts)) AS gender
    FROM (SELECT DISTINCT service FROM counts)
)
SELECT service, gender, coalesce(total, 0) AS total FROM cells LEFT JOIN counts USING (service, gender)
