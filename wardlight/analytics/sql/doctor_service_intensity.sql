-- uses: dated_encounters
SELECT hospital_name, doctor_name, count(*) AS patient_count, sum(service_total)::BIGINT AS service_count,
       sum(norm) AS expected_services, service_count / nullif(expected_services, 0) AS intensity,
       (rank() OVER (PARTITION BY hospital_name ORDER BY count(*) DESC))::INT AS workload_rank
FROM (SELECT *, avg(service_total) OVER (PARTITION BY diagnosis) AS norm FROM dated_encounters)
WHERE hospital_name IS NOT NULL AND doctor_name IS NOT NULL
GROUP BY hospital_name, doctor_name
