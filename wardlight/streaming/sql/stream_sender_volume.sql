-- uses: landed_documents
SELECT sender, make_timestamp((slot - slots_back)::BIGINT * 7200000000) AS period_start, count(*) AS line_count,
       count(*) - count(document) AS broken_lines, sum(len(bundles))::BIGINT AS bundle_count
FROM (
    SELECT *, floor(epoch(coalesce(sent_at, arrived_at)) / 7200) AS slot, unnest([0, 1, 2]) AS slots_back
    FROM landed_documents
)
GROUP BY ALL
