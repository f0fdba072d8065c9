-- Status of each staged order per export beside its previous staged status.
WITH {{warehouse}}
SELECT order_id, export_id, order_status, previous_status,
       (previous_status IS NULL OR previous_status IS DISTINCT FROM order_status) AS changed
FROM (SELECT order_id, export_id, order_status,
             lag(order_status) OVER (PARTITION BY order_id ORDER BY export_id) AS previous_status FROM stg_orders)
