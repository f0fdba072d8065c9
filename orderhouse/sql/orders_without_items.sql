-- Stored orders without stored lines.
WITH {{warehouse}}
SELECT order_id, customer_id, order_date, order_status, num_items FROM fact_order
WHERE order_id NOT IN (SELECT order_id FROM fact_order_item)
