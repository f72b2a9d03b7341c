-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY service) AS baskets FROM basket_items)
SELECT a.service AS service_a, b.service AS service_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.service < b.service
GROUP BY a.service, b.service, a.baskets, b.baskets
HAVING count(*) >= 5
