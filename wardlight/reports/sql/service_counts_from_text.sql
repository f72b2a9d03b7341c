-- uses: decoded_text_encounters
SELECT service, count(*) AS total
FROM (
    SELECT unnest(CASE WHEN len(services) = 0 THEN [''] ELSE services END) AS service
    FROM decoded_text_encounters
    WHERE make_date(year, month, day) BETWEEN DATE '2023-07-15' AND DATE '2024-05-10'
)
GROUP BY ALL
