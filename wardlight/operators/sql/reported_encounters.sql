-- uses: dated_encounters
SELECT * FROM dated_encounters WHERE ingest_date BETWEEN DATE '2023-07-15' AND DATE '2024-05-10'
