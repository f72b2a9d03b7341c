-- uses: archived_fields
SELECT id, cards[1] AS subscriber_id,
       identifiers[1][1].value AS patient_id, identifiers[2][1].value AS medical_record_id,
       try_cast(names[1] AS JSON) ->> '$[0].text' AS patient_name,
       genders[1] AS gender, birth_dates[1] AS birth_date, addresses[1][1].text AS address,
       try_cast(names[2] AS JSON) ->> '$[0].text' AS doctor_name,
       names[4] AS faculty, names[5] AS room, names[3] AS hospital_name,
       reasons[1][1].text AS diagnosis, requesters[1].display AS requester,
       array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services
FROM archived_fields
