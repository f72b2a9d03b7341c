-- uses: ranged_requests, dated_encounters
WITH days AS (SELECT DISTINCT ingest_date FROM dated_encounters)
SELECT request_id, report, start_date, end_date,
       CASE WHEN report NOT IN ('total_patients', 'patients_by_doctor', 'patients_by_faculty',
                                'disease_rate_by_faculty', 'most_common_disease', 'age_group_counts',
                                'average_age_by_diagnosis', 'service_counts', 'services_by_room',
                                'service_by_gender') THEN 'unknown_report'
            WHEN start_date IS NULL THEN 'bad_start'
            WHEN end_date IS NULL THEN 'bad_end'
            WHEN end_date < start_date THEN 'reversed'
            WHEN report <> 'total_patients'
                 AND NOT EXISTS (SELECT 1 FROM days WHERE ingest_date BETWEEN start_date AND end_date)
                 THEN 'no_data'
            ELSE 'ok' END AS verdict
FROM ranged_requests
