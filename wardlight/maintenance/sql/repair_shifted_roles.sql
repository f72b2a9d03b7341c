WITH uses AS (
    SELECT name, place, count(*) AS n
    FROM (SELECT unnest([hospital_name, faculty, room]) AS name, unnest(['hospital', 'faculty', 'room']) AS place
          FROM encounters)
    WHERE name IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT name, place FROM uses u
    WHERE NOT EXISTS (SELECT 1 FROM uses o WHERE o.name = u.name AND o.place <> u.place AND o.n >= u.n)
), shifted AS (
    SELECT *, CASE WHEN hospital_name IN (SELECT name FROM usual WHERE place = 'faculty') THEN 'left'
                   WHEN faculty IN (SELECT name FROM usual WHERE place = 'hospital') THEN 'right'
                   ELSE 'none' END AS shift
    FROM encounters
)
SELECT * REPLACE (
    CASE shift WHEN 'left' THEN NULL WHEN 'right' THEN faculty ELSE hospital_name END AS hospital_name,
    CASE shift WHEN 'left' THEN hospital_name WHEN 'right' THEN room ELSE faculty END AS faculty,
    CASE shift WHEN 'left' THEN faculty WHEN 'right' THEN NULL ELSE room END AS room,
    array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services
)
FROM shifted
