-- uses: landed_documents
WITH RECURSIVE walk (path, value, day) AS (
    SELECT '', document, make_timestamp(epoch_us(arrived_at))::DATE FROM landed_documents WHERE document IS NOT NULL
    UNION ALL
    SELECT path || coalesce('.' || unnest(json_keys(value)), '[]'),
           unnest(CASE WHEN json_type(value) = 'OBJECT' THEN value -> '$.*' ELSE value -> '$[*]' END), day
    FROM walk
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
), counted AS (
    SELECT path[2:] AS path,
           CASE coalesce(json_type(value), 'NULL')
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(*) AS occurrences, min(day) AS first_seen
    FROM walk
    WHERE path <> ''
    GROUP BY ALL
)
SELECT *, count(nullif(json_type, 'null')) OVER (PARTITION BY path) > 1 AS conflicting FROM counted
