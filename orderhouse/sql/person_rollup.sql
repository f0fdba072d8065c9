-- Stored orders and revenue per person across accounts.
WITH {{warehouse}}
SELECT d.customer_unique_id, count(DISTINCT f.customer_id) AS accounts, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.order_revenue) AS DECIMAL(22,2)) AS revenue, min(f.order_date) AS first_order_date,
       max(f.order_date) AS last_order_date
FROM fact_order f JOIN dim_customer d ON d.customer_id = f.customer_id GROUP BY ALL
