-- Raw key texts on more than one row of a landed file.
WITH {{warehouse}}
SELECT export_id, 'customers_data.csv' AS feed, customer_id AS key_text, count(*) AS copies,
       count(DISTINCT (customer_id, customer_unique_id, zip, customer_city, customer_state)) = 1 AS exact_copies
FROM c_bound WHERE has_key AND customer_id IS NOT NULL GROUP BY export_id, customer_id HAVING count(*) > 1
UNION ALL
SELECT export_id, 'orders_data.csv', order_id, count(*),
       count(DISTINCT (order_id, customer_id, order_status, t1, t2, t3, t4, t5)) = 1
FROM o_bound WHERE has_key AND order_id IS NOT NULL GROUP BY export_id, order_id HAVING count(*) > 1
UNION ALL
SELECT export_id, 'order_items_data.csv', order_id || '/' || item_text, count(*),
       count(DISTINCT (order_id, item_text, product_id, seller_id, ship_text, price_text, freight_text)) = 1
FROM i_bound WHERE has_key AND has_item AND order_id IS NOT NULL AND item_text IS NOT NULL
GROUP BY export_id, order_id || '/' || item_text HAVING count(*) > 1
