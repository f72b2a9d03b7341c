-- uses: dated_encounters
SELECT (3 - grouping(hospital_name) - grouping(faculty) - grouping(room))::INT AS level,
       hospital_name, faculty, room, count(*) AS patient_count, count(DISTINCT patient_id) AS distinct_patients,
       coalesce(sum(service_total), 0)::BIGINT AS service_count
FROM dated_encounters
GROUP BY ROLLUP (hospital_name, faculty, room)
