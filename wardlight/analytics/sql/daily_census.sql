-- uses: dated_encounters
WITH counts AS (
    SELECT hospital_name, ingest_date, count(*) AS n FROM dated_encounters WHERE hospital_name IS NOT NULL GROUP BY ALL
), days AS (
    SELECT hospital_name,
           unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM counts
    GROUP BY hospital_name
)
SELECT hospital_name, ingest_date, coalesce(n, 0) AS patient_count,
       avg(coalesce(n, 0)) OVER (PARTITION BY hospital_name ORDER BY ingest_date ROWS 6 PRECEDING) AS week_mean,
       (sum(coalesce(n, 0)) OVER (PARTITION BY hospital_name, year(ingest_date) ORDER BY ingest_date))::BIGINT
           AS year_to_date
FROM days LEFT JOIN counts USING (hospital_name, ingest_date)
