-- uses: current_versions
WITH merged AS (
    SELECT *, 'kept' AS action FROM encounters ANTI JOIN current_versions USING (id, medical_record_id)
    UNION ALL
    SELECT * EXCLUDE (delivery, deliveries),
           year(delivery.day)::INT, month(delivery.day)::INT, day(delivery.day)::INT,
           CASE WHEN EXISTS (SELECT 1 FROM encounters e WHERE e.id = v.id AND e.medical_record_id = v.medical_record_id)
                THEN 'updated' ELSE 'inserted' END
    FROM current_versions v
)
SELECT * REPLACE (array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services) FROM merged
