SELECT basket, unnest(items) AS service
FROM (SELECT row_number() OVER (ORDER BY services) AS basket, list_distinct(services) AS items FROM encounters)
