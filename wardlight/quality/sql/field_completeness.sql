SELECT hospital_name, field, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length, (row_count - null_count - blank_count) / row_count AS filled_rate
FROM encounters UNPIVOT INCLUDE NULLS (
    value FOR field IN (id, subscriber_id, patient_id, medical_record_id, patient_name, gender, birth_date,
                        address, doctor_name, faculty, room, diagnosis, requester)
)
GROUP BY hospital_name, field
