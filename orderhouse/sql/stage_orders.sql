-- Typed orders of every passing orders file of a runnable export.
WITH {{warehouse}}
SELECT * FROM stg_orders
