-- Stored lines with a negative price beside their order's revenue.
WITH {{warehouse}}
SELECT i.order_id, i.order_item_id, i.price, f.order_revenue, f.order_revenue < 0 AS order_negative
FROM fact_order_item i LEFT JOIN fact_order f ON f.order_id = i.order_id WHERE i.price < 0
