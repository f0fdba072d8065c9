-- Per purchase month: orders, revenue and mean order value.
WITH {{warehouse}}
SELECT month, orders, revenue, CAST(revenue AS DOUBLE) / orders AS mean_order_value FROM (
  SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
         CAST(sum(order_revenue) AS DECIMAL(22,2)) AS revenue FROM final_orders GROUP BY ALL)
