-- uses: dated_encounters
WITH orders AS (
    SELECT *, ingest_date - lag(ingest_date) OVER (PARTITION BY patient_id, service ORDER BY ingest_date) AS gap
    FROM (SELECT DISTINCT patient_id, ingest_date, unnest(services) AS service FROM dated_encounters)
    WHERE patient_id IS NOT NULL AND service IS NOT NULL
)
SELECT service, count(*) AS order_count, count(*) FILTER (gap <= 7) AS repeat_count,
       count(DISTINCT patient_id) FILTER (gap <= 7) AS repeat_patients, repeat_count / order_count AS repeat_rate
FROM orders
GROUP BY service
