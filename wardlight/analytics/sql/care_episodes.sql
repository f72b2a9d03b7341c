-- uses: dated_encounters
WITH gaps AS (
    SELECT *, ingest_date - lag(ingest_date) OVER (PARTITION BY patient_id ORDER BY ingest_date) AS gap
    FROM dated_encounters
    WHERE patient_id IS NOT NULL
), episodes AS (
    SELECT *, (1 + count(*) FILTER (gap > 14) OVER (PARTITION BY patient_id ORDER BY ingest_date))::INT AS episode_no
    FROM gaps
)
SELECT patient_id, episode_no, min(ingest_date) AS start_date, max(ingest_date) AS end_date,
       count(*) AS encounter_count, count(DISTINCT faculty) AS faculty_count,
       sum(service_total)::BIGINT AS service_count,
       first(diagnosis ORDER BY ingest_date, diagnosis) FILTER (diagnosis <> '') AS first_diagnosis
FROM episodes
GROUP BY patient_id, episode_no
