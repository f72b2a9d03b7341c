-- uses: landed_encounters
SELECT make_timestamp(epoch_us(coalesce(delivery.sent_at, delivery.arrived_at)))::DATE AS sent_date, service,
       count(*) AS total,
       count(*) FILTER (epoch_us(delivery.arrived_at) - epoch_us(delivery.sent_at) > 86400000000) AS late_total
FROM (SELECT delivery, unnest(services) AS service FROM landed_encounters)
WHERE service IS NOT NULL
GROUP BY ALL
