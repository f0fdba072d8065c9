-- Distinct accounts and persons per purchase month of the mart.
WITH {{warehouse}}
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_unique_id) AS active_persons
FROM final_orders GROUP BY ALL
