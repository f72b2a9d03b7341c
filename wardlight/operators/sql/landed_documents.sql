SELECT *, document ->> '$.id' AS id, coalesce(document -> '$.transactions.entry[*]', []) AS bundles
FROM (
    -- DuckDB allows a comma before a closing bracket; JSON does not.
    SELECT *, CASE WHEN json_type(try_cast(json_text AS JSON)) = 'OBJECT'
                    AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
                   THEN try_cast(json_text AS JSON) END AS document
    FROM bundle_lines
)
