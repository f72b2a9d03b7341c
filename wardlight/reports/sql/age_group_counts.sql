-- uses: aged_encounters
SELECT count(*) FILTER (age < 18) AS children_count,
       count(*) FILTER (age BETWEEN 18 AND 59) AS adults_count,
       count(*) FILTER (age >= 60) AS elders_count
FROM aged_encounters
WHERE ingest_date BETWEEN DATE '2023-07-15' AND DATE '2024-05-10'
