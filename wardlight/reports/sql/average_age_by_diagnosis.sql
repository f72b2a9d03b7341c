-- uses: aged_encounters
SELECT diagnosis, trunc(sum(age) / count(*))::BIGINT AS average_age
FROM aged_encounters
WHERE ingest_date BETWEEN DATE '2023-07-15' AND DATE '2024-05-10' AND age IS NOT NULL AND diagnosis <> ''
GROUP BY ALL
