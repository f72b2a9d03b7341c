-- uses: archived_fields
WITH bundles AS (
    SELECT reasons[1][1].text AS diagnosis, list_distinct([r.text FOR r IN flatten(reasons)]) AS texts,
           count(*) OVER (PARTITION BY reasons[1][1].text) AS main_count
    FROM archived_fields
)
SELECT diagnosis, secondary, count(*) AS together, main_count, together / main_count AS share
FROM (SELECT *, unnest(texts) AS secondary FROM bundles)
WHERE diagnosis <> '' AND secondary NOT IN ('', diagnosis)
GROUP BY diagnosis, secondary, main_count
