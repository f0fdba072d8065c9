-- Orders, accounts and revenue per verbatim customer state.
WITH {{warehouse}}
SELECT customer_state, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(order_revenue) AS DECIMAL(22,2)) AS revenue
FROM final_orders GROUP BY ALL
