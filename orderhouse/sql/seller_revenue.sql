-- Lines, orders and price total per seller over stored lines.
WITH {{warehouse}}
SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_item GROUP BY ALL
