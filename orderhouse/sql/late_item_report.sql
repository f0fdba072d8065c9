-- Stored lines first loaded by a later run than their order.
WITH {{warehouse}}
SELECT i.order_id, i.order_item_id, o.first_export AS order_first_export, i.first_export AS item_first_export
FROM (SELECT order_id, order_item_id, min(export_id) AS first_export FROM kept_items GROUP BY ALL) i
JOIN fact_first o ON o.order_id = i.order_id
WHERE i.first_export > o.first_export
