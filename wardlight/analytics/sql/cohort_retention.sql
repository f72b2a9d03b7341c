WITH activity AS (
    SELECT DISTINCT hospital_name, patient_id, make_date(year, month, 1) AS active_month,
           min(make_date(year, month, 1)) OVER (PARTITION BY hospital_name, patient_id) AS cohort_month
    FROM encounters
    WHERE hospital_name IS NOT NULL AND patient_id IS NOT NULL
), followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, last_month)))::INT AS months_after
    FROM (SELECT *, (SELECT max(make_date(year, month, 1)) FROM encounters) AS last_month FROM activity)
)
SELECT hospital_name, cohort_month, months_after, count(DISTINCT patient_id) AS cohort_size,
       count(*) FILTER (date_diff('month', cohort_month, active_month) = months_after) AS active_patients,
       active_patients / cohort_size AS retention
FROM followed
GROUP BY hospital_name, cohort_month, months_after
