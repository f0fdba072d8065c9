-- Latest staged row of every order.
WITH {{warehouse}}
SELECT * EXCLUDE (export_id, rn), export_id AS last_export_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY export_id DESC) AS rn FROM stg_orders) WHERE rn = 1
