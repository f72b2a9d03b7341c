-- uses: archived_bundles
WITH entries AS (
    SELECT id, bundle_no, [r.name FOR r IN resources] AS names,
           generate_subscripts(resources, 1)::INT AS entry_no, unnest(resources) AS r
    FROM archived_bundles
)
SELECT id, bundle_no, entry_no, r.resourceType AS resource_type,
       CASE WHEN r.name IS NOT NULL
            THEN ['patient', 'doctor', 'hospital', 'faculty', 'room'][list_count(names[1:entry_no])] END AS role,
       CASE WHEN json_type(try_cast(r.name AS JSON)) = 'ARRAY'
            THEN try_cast(r.name AS JSON) ->> '$[0].text' ELSE r.name END AS display_name,
       r.identifier[1].value AS identifier, r.code.coding[1].display AS service
FROM entries
WHERE r IS NOT NULL
