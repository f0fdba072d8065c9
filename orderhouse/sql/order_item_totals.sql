-- Per export whose items file stages and order id: line count and price sum.
WITH {{warehouse}}
SELECT export_id, order_id, CAST(count(*) AS INTEGER) AS num_items, CAST(sum(price) AS DECIMAL(12,2)) AS items_subtotal
FROM stg_items GROUP BY ALL
