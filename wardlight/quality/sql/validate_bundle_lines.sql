-- uses: landed_documents
SELECT line_id, file_name,
       CASE WHEN trim(json_text, ' ' || chr(9)) = '' THEN 'blank' WHEN document IS NULL THEN 'malformed'
            WHEN len(bundles) = 0 THEN 'no_bundles' WHEN id IS NULL THEN 'no_id' ELSE 'ok' END AS status,
       id, len(bundles)::INT AS bundle_count,
       coalesce(len(document -> '$.transactions.entry[*].entry[*]'), 0)::INT AS entry_count
FROM landed_documents
