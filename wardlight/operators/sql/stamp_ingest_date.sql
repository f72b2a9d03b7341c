-- uses: flatten_encounters
SELECT *, 2024 AS year, 6 AS month, 15 AS day FROM flatten_encounters
