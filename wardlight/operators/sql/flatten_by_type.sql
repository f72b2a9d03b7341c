-- uses: archived_bundles
WITH typed AS (
    SELECT *,
           [r FOR r IN resources IF r.resourceType = 'Patient'] AS patients,
           [r FOR r IN resources IF r.resourceType = 'Encounter'] AS visits,
           [r.name FOR r IN resources IF r.resourceType = 'Practitioner'] AS doctors,
           [r.name FOR r IN resources IF r.resourceType = 'Organization'] AS hospitals,
           [r.name FOR r IN resources IF r.resourceType = 'Location' AND r.name IS NOT NULL] AS places
    FROM archived_bundles
)
SELECT id, list_any_value([r.subscriberId FOR r IN resources]) AS subscriber_id,
       list_any_value([r.identifier FOR r IN patients])[1].value AS patient_id,
       list_any_value([r.identifier FOR r IN visits])[1].value AS medical_record_id,
       try_cast(list_any_value([r.name FOR r IN patients]) AS JSON) ->> '$[0].text' AS patient_name,
       list_any_value([r.gender FOR r IN resources]) AS gender,
       list_any_value([r.birthDate FOR r IN resources]) AS birth_date,
       list_any_value([r.address FOR r IN resources])[1].text AS address,
       try_cast(list_any_value(doctors) AS JSON) ->> '$[0].text' AS doctor_name,
       places[1] AS faculty, places[2] AS room, list_any_value(hospitals) AS hospital_name,
       list_any_value([r.reasonCode FOR r IN resources])[1].text AS diagnosis,
       list_any_value([r.requester FOR r IN resources]).display AS requester,
       array_to_string([coalesce(r.code.coding[1].display, '?') FOR r IN resources IF r.code IS NOT NULL], '|')
           AS services
FROM typed
