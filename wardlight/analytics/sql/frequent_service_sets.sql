-- uses: basket_items
WITH RECURSIVE total AS (SELECT count(DISTINCT basket) AS n FROM basket_items),
sets (basket, members) AS (
    SELECT basket, [service] FROM basket_items
    QUALIFY 200 * count(*) OVER (PARTITION BY service) >= (SELECT n FROM total)
    UNION ALL
    SELECT basket, list_append(members, service) FROM sets JOIN basket_items USING (basket)
    WHERE service > members[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY members, service) >= (SELECT n FROM total)
)
SELECT array_to_string(members, '|') AS services, len(members)::INT AS set_size, count(*) AS basket_count,
       count(*) / (SELECT n FROM total) AS support
FROM sets
GROUP BY members
