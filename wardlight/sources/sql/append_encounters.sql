-- uses: landed_encounters
SELECT * EXCLUDE (delivery) REPLACE (array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services),
       year(delivery.day)::INT AS year, month(delivery.day)::INT AS month, day(delivery.day)::INT AS day
FROM landed_encounters
