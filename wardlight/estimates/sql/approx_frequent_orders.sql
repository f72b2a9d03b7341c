SELECT (row_number() OVER (ORDER BY count(*) DESC, diagnosis, service))::INT AS place, diagnosis, service,
       count(*) AS orders_estimate, (sum(count(*)) OVER ())::BIGINT AS total_orders
FROM (SELECT diagnosis, unnest(services) AS service FROM encounters)
WHERE diagnosis <> '' AND service IS NOT NULL
GROUP BY diagnosis, service
QUALIFY place <= 100
