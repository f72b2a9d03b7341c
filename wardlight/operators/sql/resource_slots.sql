-- uses: archived_fields
SELECT id, bundle_no, cards[1] AS subscriber_id,
       names[1] AS patient, names[2] AS doctor, names[3] AS hospital, names[4] AS faculty, names[5] AS room,
       genders[1] AS gender, birth_dates[1] AS birth_date,
       array_to_string([coalesce(i.value, '?') FOR i IN identifiers[1]], '|') AS patient_identifiers,
       array_to_string([coalesce(i.value, '?') FOR i IN identifiers[2]], '|') AS record_identifiers,
       array_to_string([coalesce(a.text, '?') FOR a IN addresses[1]], '|') AS addresses,
       array_to_string([coalesce(r.text, '?') FOR r IN reasons[1]], '|') AS reasons,
       requesters[1].display AS requester, len(services)::INT AS code_count
FROM archived_fields
