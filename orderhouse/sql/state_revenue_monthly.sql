-- Per customer state and purchase month of the mart: orders, accounts and revenue.
WITH {{warehouse}}
SELECT customer_state, date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(order_revenue) AS DECIMAL(22,2)) AS revenue
FROM final_orders GROUP BY ALL
