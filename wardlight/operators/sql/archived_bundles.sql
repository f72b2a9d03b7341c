SELECT id, bundle_no::INT AS bundle_no, list_transform(bundle.entry, lambda e: e.resource) AS resources
FROM (
    SELECT id, generate_subscripts(transactions.entry, 1) AS bundle_no, unnest(transactions.entry) AS bundle
    FROM bundle_docs
)
