WITH checked AS (
    -- DuckDB allows a comma before a closing bracket; JSON does not.
    SELECT *, CASE WHEN NOT regexp_matches(services, ',\s*\]\s*$') THEN try_cast(services AS JSON) END AS list
    FROM encounter_text
)
SELECT * EXCLUDE (list) REPLACE (
    CASE WHEN json_type(list) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(list, '$[*]'))
         THEN list_filter(list ->> '$[*]', lambda s: s IS NOT NULL)
         ELSE list_transform(string_split(replace(trim(services, '[]'), '\"', ''), '","'),
                             lambda s: replace(s, '"', ''))
    END AS services,
    year::INT AS year, month::INT AS month, day::INT AS day)
FROM checked
