-- uses: read_bundles
SELECT * FROM read_bundles
