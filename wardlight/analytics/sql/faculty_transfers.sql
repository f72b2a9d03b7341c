-- uses: dated_encounters
WITH moves AS (
    SELECT patient_id, faculty AS from_faculty, lead(faculty) OVER timeline AS to_faculty,
           lead(ingest_date) OVER timeline - ingest_date AS gap
    FROM (SELECT DISTINCT patient_id, ingest_date, medical_record_id, faculty FROM dated_encounters)
    WHERE patient_id IS NOT NULL AND faculty IS NOT NULL
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY ingest_date, medical_record_id NULLS LAST, faculty)
)
SELECT from_faculty, to_faculty, count(*) AS move_count, count(DISTINCT patient_id) AS distinct_patients,
       avg(gap) AS mean_gap_days, count(*) / sum(count(*)) OVER (PARTITION BY from_faculty) AS share
FROM moves
WHERE gap <= 30
GROUP BY from_faculty, to_faculty
