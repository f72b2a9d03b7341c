-- uses: dated_encounters
WITH daily AS (
    SELECT diagnosis, ingest_date, count(*) AS patient_count FROM dated_encounters WHERE diagnosis <> '' GROUP BY ALL
), baselines AS (
    SELECT d.diagnosis, d.ingest_date, d.patient_count, coalesce(b.patient_count, 0) AS n
    FROM (SELECT *, unnest(range(1, 29))::INT AS days_back FROM daily) d
    LEFT JOIN daily b ON b.diagnosis = d.diagnosis AND b.ingest_date = d.ingest_date - d.days_back
    WHERE d.patient_count >= 5 AND d.ingest_date >= (SELECT min(ingest_date) + 28 FROM dated_encounters)
)
SELECT diagnosis, ingest_date, patient_count, avg(n) AS baseline_mean, stddev_samp(n) AS baseline_sd
FROM baselines
GROUP BY diagnosis, ingest_date, patient_count
HAVING patient_count > avg(n) + 3 * stddev_samp(n) + 1e-9
