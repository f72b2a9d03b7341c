-- uses: archived_fields
SELECT len(names)::INT AS name_count, count(*) AS bundle_count FROM archived_fields GROUP BY ALL
