-- uses: dated_encounters
WITH attendances AS (SELECT DISTINCT patient_id, hospital_name, faculty, ingest_date FROM dated_encounters)
SELECT hospital_name, faculty, count(*) AS attendances, count(*) FILTER (gap <= 7) AS returns_7d,
       count(*) FILTER (gap <= 30) AS returns_30d, returns_30d / count(*) AS rate_30d
FROM (
    SELECT *, (
        SELECT min(b.ingest_date) FROM attendances b WHERE b.patient_id = a.patient_id AND b.ingest_date > a.ingest_date
    ) - ingest_date AS gap
    FROM attendances a
)
WHERE patient_id IS NOT NULL AND hospital_name IS NOT NULL AND faculty IS NOT NULL
  AND ingest_date <= (SELECT max(ingest_date) - 30 FROM attendances)
GROUP BY hospital_name, faculty
