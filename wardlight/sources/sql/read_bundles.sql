-- uses: landed_documents
SELECT id, len(bundles)::INT AS bundle_count FROM landed_documents WHERE document IS NOT NULL
