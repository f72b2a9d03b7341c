-- uses: landed_encounters
SELECT *, false AS is_landed FROM encounters
UNION ALL
SELECT * EXCLUDE (delivery), year(delivery.day)::INT, month(delivery.day)::INT, day(delivery.day)::INT, true
FROM landed_encounters
