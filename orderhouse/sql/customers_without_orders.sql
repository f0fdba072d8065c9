-- Stored customers no stored order names.
WITH {{warehouse}}
SELECT customer_id, customer_unique_id, city, state FROM dim_customer
WHERE customer_id NOT IN (SELECT customer_id FROM fact_order WHERE customer_id IS NOT NULL)
