WITH people AS (
    SELECT DISTINCT patient_id, birth_date, lower(patient_name) AS name
    FROM encounters
    WHERE patient_id <> 'P-WALKIN' AND patient_name <> '' AND birth_date <> ''
), shortened AS (
    SELECT *, [left(name, i - 1) || substr(name, i + 1) FOR i IN generate_series(1, length(name))] AS cuts FROM people
)
SELECT a.patient_id AS patient_a, b.patient_id AS patient_b, min((a.name <> b.name)::INT) AS name_distance
FROM shortened a JOIN shortened b ON a.birth_date = b.birth_date AND a.patient_id < b.patient_id
WHERE list_contains(a.cuts, b.name) OR list_contains(b.cuts, a.name)
   OR list_bool_or([cut[1] = cut[2] FOR cut IN list_zip(a.cuts, b.cuts)])
GROUP BY ALL
