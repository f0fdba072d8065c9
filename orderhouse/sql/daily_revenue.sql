-- Per order date of the mart: orders, lines and revenue.
WITH {{warehouse}}
SELECT order_date, count(*) AS orders, sum(num_items) AS items, CAST(sum(order_revenue) AS DECIMAL(22,2)) AS revenue
FROM final_orders GROUP BY order_date
