-- uses: archived_fields
SELECT service, count(*) AS total FROM (SELECT unnest(services) AS service FROM archived_fields) GROUP BY ALL
