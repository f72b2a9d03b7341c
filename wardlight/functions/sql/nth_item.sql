SELECT services[1] AS first_service, services[2] AS second_service, count(*) AS patient_count
FROM encounters
GROUP BY ALL
