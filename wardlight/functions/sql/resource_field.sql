-- uses: explode_bundles
SELECT resource_types AS layout, count(*) AS bundle_count FROM explode_bundles GROUP BY ALL
