-- uses: landed_documents
WITH bundles AS (
    SELECT line_id, sent_at, arrived_at, id,
           generate_subscripts(bundles, 1)::INT AS bundle_no, unnest(bundles) AS bundle
    FROM landed_documents
), fields AS (
    SELECT *,
           [v FOR v IN (bundle ->> '$.entry[*].resource.subscriberId') IF v IS NOT NULL] AS cards,
           [v FOR v IN json_extract(bundle, '$.entry[*].resource.identifier') IF json_type(v) = 'ARRAY'] AS identifiers,
           [v FOR v IN json_extract(bundle, '$.entry[*].resource.name') IF json_type(v) <> 'NULL'] AS names,
           [v FOR v IN (bundle ->> '$.entry[*].resource.gender') IF v IS NOT NULL] AS genders,
           [v FOR v IN (bundle ->> '$.entry[*].resource.birthDate') IF v IS NOT NULL] AS birth_dates,
           [v FOR v IN json_extract(bundle, '$.entry[*].resource.address') IF json_type(v) = 'ARRAY'] AS addresses,
           [v FOR v IN json_extract(bundle, '$.entry[*].resource.reasonCode') IF json_type(v) = 'ARRAY'] AS reasons,
           [v FOR v IN json_extract(bundle, '$.entry[*].resource.requester') IF json_type(v) = 'OBJECT'] AS requesters,
           [v FOR v IN json_extract(bundle, '$.entry[*].resource.code') IF json_type(v) = 'OBJECT'] AS codes
    FROM bundles
)
SELECT id, cards[1] AS subscriber_id,
       identifiers[1] ->> '$[0].value' AS patient_id, identifiers[2] ->> '$[0].value' AS medical_record_id,
       names[1] ->> '$[0].text' AS patient_name, genders[1] AS gender, birth_dates[1] AS birth_date,
       addresses[1] ->> '$[0].text' AS address, names[2] ->> '$[0].text' AS doctor_name,
       names[4] ->> '$' AS faculty, names[5] ->> '$' AS room, names[3] ->> '$' AS hospital_name,
       reasons[1] ->> '$[0].text' AS diagnosis, requesters[1] ->> '$.display' AS requester,
       CASE WHEN json_type(bundle, '$.entry') = 'ARRAY'
            THEN [(c ->> '$.coding[0].display') FOR c IN codes] END AS services,
       {'line_id': line_id, 'bundle_no': bundle_no, 'sent_at': sent_at, 'arrived_at': arrived_at,
        'day': make_timestamp(epoch_us(arrived_at))::DATE} AS delivery
FROM fields
