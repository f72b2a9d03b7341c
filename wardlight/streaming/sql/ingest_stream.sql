-- uses: landed_encounters
SELECT * EXCLUDE (delivery) REPLACE (array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services),
       2024 AS year, 6 AS month, 15 AS day
FROM landed_encounters
