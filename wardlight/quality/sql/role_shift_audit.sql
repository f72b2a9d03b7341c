-- uses: archived_bundles
WITH names AS (
    SELECT [r.name FOR r IN resources IF r.name IS NOT NULL] AS in_order,
           [r.name FOR r IN resources IF r.name IS NOT NULL AND r.resourceType = 'Practitioner'] AS doctors,
           [r.name FOR r IN resources IF r.name IS NOT NULL AND r.resourceType = 'Organization'] AS hospitals,
           [r.name FOR r IN resources IF r.name IS NOT NULL AND r.resourceType = 'Location'] AS places
    FROM archived_bundles
), checked AS (
    SELECT hospitals[1] AS hospital_name,
           in_order[2] IS DISTINCT FROM doctors[1] AS doctor, in_order[3] IS DISTINCT FROM hospitals[1] AS hospital,
           in_order[4] IS DISTINCT FROM places[1] AS faculty, in_order[5] IS DISTINCT FROM places[2] AS room
    FROM names
)
SELECT hospital_name, count(*) AS bundle_count,
       count(*) FILTER (doctor) AS wrong_doctor, count(*) FILTER (hospital) AS wrong_hospital,
       count(*) FILTER (faculty) AS wrong_faculty, count(*) FILTER (room) AS wrong_room,
       count(*) FILTER (doctor OR hospital OR faculty OR room) AS wrong_any
FROM checked
GROUP BY ALL
