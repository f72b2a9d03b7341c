-- uses: archived_bundles
SELECT id, bundle_no,
       [r.subscriberId FOR r IN resources IF r.subscriberId IS NOT NULL] AS cards,
       [r.identifier FOR r IN resources IF r.identifier IS NOT NULL] AS identifiers,
       [r.name FOR r IN resources IF r.name IS NOT NULL] AS names,
       [r.gender FOR r IN resources IF r.gender IS NOT NULL] AS genders,
       [r.birthDate FOR r IN resources IF r.birthDate IS NOT NULL] AS birth_dates,
       [r.address FOR r IN resources IF r.address IS NOT NULL] AS addresses,
       [r.reasonCode FOR r IN resources IF r.reasonCode IS NOT NULL] AS reasons,
       [r.requester FOR r IN resources IF r.requester IS NOT NULL] AS requesters,
       [r.code.coding[1].display FOR r IN resources IF r.code IS NOT NULL] AS services
FROM archived_bundles
