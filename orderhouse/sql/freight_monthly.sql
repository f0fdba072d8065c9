-- Price and freight of the latest staged lines per purchase month of their latest staged order.
WITH {{warehouse}},
lines AS (SELECT * FROM stg_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY export_id DESC) = 1),
orders AS (SELECT * FROM stg_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_id DESC) = 1)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(*) AS lines,
       sum(price) AS price_total, sum(freight_value) AS freight_total,
       CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(price) AS DOUBLE), 0) AS freight_share
FROM lines l LEFT JOIN orders o USING (order_id) GROUP BY 1
