-- Lifetime orders and revenue per stored customer beside the dimension's figures.
WITH {{warehouse}}
SELECT d.customer_id, count(f.order_id) AS orders, CAST(coalesce(sum(f.order_revenue), 0) AS DECIMAL(22,2)) AS revenue,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       d.total_orders AS dim_total_orders, d.total_revenue AS dim_total_revenue
FROM dim_customer d LEFT JOIN fact_order f ON f.customer_id = d.customer_id
GROUP BY d.customer_id, d.total_orders, d.total_revenue
