-- Per purchase month: stored orders and the canceled share.
WITH {{warehouse}}
SELECT month, orders, canceled, canceled / orders AS cancel_share FROM (
  SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
         count_if(lower(trim(order_status)) = 'canceled') AS canceled FROM fact_order GROUP BY ALL)
