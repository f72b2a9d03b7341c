SELECT *, make_date(year, month, day) AS ingest_date,
       coalesce(len(list_filter(services, lambda s: s IS NOT NULL)), 0) AS service_total
FROM encounters
