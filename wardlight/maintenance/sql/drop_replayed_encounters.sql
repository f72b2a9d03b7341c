SELECT * REPLACE (array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services)
FROM (SELECT *, count(*) AS copies FROM encounters GROUP BY ALL)
