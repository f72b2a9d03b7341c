WITH rates AS (
    SELECT faculty, diagnosis, make_date(year, month, 1) AS month_start, count(*) AS patient_count,
           count(*) / sum(count(*)) OVER (PARTITION BY faculty, year, month) AS disease_rate
    FROM encounters
    WHERE faculty IS NOT NULL
    GROUP BY faculty, diagnosis, year, month
)
SELECT r.*, (
    SELECT sum(CASE WHEN p.diagnosis IS NOT DISTINCT FROM r.diagnosis THEN p.disease_rate ELSE 0 END)
    FROM rates p
    WHERE p.faculty = r.faculty AND p.month_start = r.month_start - INTERVAL 1 MONTH
) AS previous_rate
FROM rates r
