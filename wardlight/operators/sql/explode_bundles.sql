-- uses: archived_bundles
SELECT id, bundle_no, len(resources)::INT AS entry_count,
       array_to_string([coalesce(r.resourceType, '?') FOR r IN resources], '|') AS resource_types
FROM archived_bundles
