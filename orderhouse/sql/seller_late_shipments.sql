-- Latest staged lines per seller that reached the carrier after their shipping limit.
WITH {{warehouse}},
lines AS (SELECT * FROM stg_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY export_id DESC) = 1),
orders AS (SELECT * FROM stg_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_id DESC) = 1),
shipped AS (
  SELECT seller_id, order_delivered_carrier_date AS carrier, shipping_limit_date AS due
  FROM lines LEFT JOIN orders USING (order_id))
SELECT seller_id, count(*) AS lines, count(carrier) AS shipped, count(*) FILTER (carrier > due) AS late,
       count(*) FILTER (carrier > due) / nullif(count(carrier), 0) AS late_share,
       avg(epoch(carrier - due) / 86400.0) FILTER (carrier > due) AS mean_days_late
FROM shipped GROUP BY 1
