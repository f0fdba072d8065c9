-- Shared DuckDB common table expressions: staging and the replayed warehouse.
-- Query files include this block where they write {{warehouse}}.
files AS (
  SELECT export_id, feed, file_path, string_split(header, ',') AS names FROM feed_manifest
),
proceed AS (
  SELECT export_id,
         count(DISTINCT feed) FILTER (WHERE feed IN ('customers_data.csv', 'orders_data.csv', 'order_items_data.csv')) = 3 AS proceed
  FROM feed_manifest GROUP BY export_id
),
c_bound AS (
  SELECT c.export_id,
         CASE WHEN list_contains(f.names, 'customer_id') THEN c.customer_id END AS customer_id,
         CASE WHEN list_contains(f.names, 'customer_unique_id') THEN c.customer_unique_id END AS customer_unique_id,
         CASE WHEN list_contains(f.names, 'customer_zip_code_prefix') THEN c.customer_zip_code_prefix END AS zip,
         CASE WHEN list_contains(f.names, 'customer_city') THEN c.customer_city END AS customer_city,
         CASE WHEN list_contains(f.names, 'customer_state') THEN c.customer_state END AS customer_state,
         list_contains(f.names, 'customer_id') AS has_key
  FROM customer_feed c JOIN files f ON f.export_id = c.export_id AND f.feed = 'customers_data.csv'
),
c_judged AS (
  SELECT *,
         (zip IS NOT NULL AND zip NOT IN ('', 'NULL') AND NOT regexp_full_match(zip, '[+-]?[0-9]+')) AS bad_integer,
         (zip IS NOT NULL AND zip NOT IN ('', 'NULL') AND regexp_full_match(zip, '[+-]?[0-9]+') AND try_cast(zip AS INTEGER) IS NULL) AS out_of_range,
         (coalesce(length(customer_id) > 50, false) OR coalesce(length(customer_unique_id) > 50, false)
          OR coalesce(length(customer_city) > 255, false) OR coalesce(length(customer_state) > 10, false)) AS too_long,
         CASE WHEN zip IS NULL OR zip IN ('', 'NULL') THEN NULL ELSE try_cast(zip AS INTEGER) END AS zip_prefix
  FROM c_bound
),
c_dups AS (
  SELECT export_id, customer_id FROM c_judged WHERE has_key GROUP BY ALL HAVING count(*) > 1
),
c_rows AS (
  SELECT j.*, (d.export_id IS NOT NULL) AS duplicate_key
  FROM c_judged j LEFT JOIN c_dups d
    ON d.export_id = j.export_id AND d.customer_id IS NOT DISTINCT FROM j.customer_id AND j.has_key
),
o_bound AS (
  SELECT o.export_id,
         CASE WHEN list_contains(f.names, 'order_id') THEN o.order_id END AS order_id,
         CASE WHEN list_contains(f.names, 'customer_id') THEN o.customer_id END AS customer_id,
         CASE WHEN list_contains(f.names, 'order_status') THEN o.order_status END AS order_status,
         CASE WHEN list_contains(f.names, 'order_purchase_timestamp') THEN o.order_purchase_timestamp END AS t1,
         CASE WHEN list_contains(f.names, 'order_approved_at') THEN o.order_approved_at END AS t2,
         CASE WHEN list_contains(f.names, 'order_delivered_carrier_date') THEN o.order_delivered_carrier_date END AS t3,
         CASE WHEN list_contains(f.names, 'order_delivered_customer_date') THEN o.order_delivered_customer_date END AS t4,
         CASE WHEN list_contains(f.names, 'order_estimated_delivery_date') THEN o.order_estimated_delivery_date END AS t5,
         list_contains(f.names, 'order_id') AS has_key,
         list_contains(f.names, 'order_purchase_timestamp') AS has_t1
  FROM order_feed o JOIN files f ON f.export_id = o.export_id AND f.feed = 'orders_data.csv'
),
o_parsed AS (
  SELECT *,
         {{ts:t1}} AS p1, {{ts:t2}} AS p2, {{ts:t3}} AS p3, {{ts:t4}} AS p4, {{ts:t5}} AS p5
  FROM o_bound
),
o_judged AS (
  SELECT *,
         ((has_t1 AND p1 IS NULL)
          OR (t2 IS NOT NULL AND t2 <> '' AND p2 IS NULL) OR (t3 IS NOT NULL AND t3 <> '' AND p3 IS NULL)
          OR (t4 IS NOT NULL AND t4 <> '' AND p4 IS NULL) OR (t5 IS NOT NULL AND t5 <> '' AND p5 IS NULL)) AS bad_timestamp,
         (coalesce(length(order_id) > 50, false) OR coalesce(length(customer_id) > 50, false)
          OR coalesce(length(order_status) > 50, false)) AS too_long
  FROM o_parsed
),
o_dups AS (
  SELECT export_id, order_id FROM o_judged WHERE has_key GROUP BY ALL HAVING count(*) > 1
),
o_rows AS (
  SELECT j.*, (d.export_id IS NOT NULL) AS duplicate_key
  FROM o_judged j LEFT JOIN o_dups d
    ON d.export_id = j.export_id AND d.order_id IS NOT DISTINCT FROM j.order_id AND j.has_key
),
i_bound AS (
  SELECT i.export_id,
         CASE WHEN list_contains(f.names, 'order_id') THEN i.order_id END AS order_id,
         CASE WHEN list_contains(f.names, 'order_item_id') THEN i.order_item_id END AS item_text,
         CASE WHEN list_contains(f.names, 'product_id') THEN i.product_id END AS product_id,
         CASE WHEN list_contains(f.names, 'seller_id') THEN i.seller_id END AS seller_id,
         CASE WHEN list_contains(f.names, 'shipping_limit_date') THEN i.shipping_limit_date END AS ship_text,
         CASE WHEN list_contains(f.names, 'price') THEN i.price END AS price_text,
         CASE WHEN list_contains(f.names, 'freight_value') THEN i.freight_value END AS freight_text,
         list_contains(f.names, 'order_id') AS has_key,
         list_contains(f.names, 'order_item_id') AS has_item,
         list_contains(f.names, 'shipping_limit_date') AS has_ship,
         list_contains(f.names, 'price') AS has_price,
         list_contains(f.names, 'freight_value') AS has_freight
  FROM order_item_feed i JOIN files f ON f.export_id = i.export_id AND f.feed = 'order_items_data.csv'
),
i_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(item_text, '[+-]?[0-9]+') THEN try_cast(item_text AS INTEGER) END AS order_item_id,
         CASE WHEN regexp_full_match(price_text, '-?[0-9]+([.][0-9]+)?') THEN try_cast(round(try_cast(price_text AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS price,
         CASE WHEN regexp_full_match(freight_text, '-?[0-9]+([.][0-9]+)?') THEN try_cast(round(try_cast(freight_text AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS freight_value,
         {{ts:ship_text}} AS shipping_limit_date
  FROM i_bound
),
i_judged AS (
  SELECT *,
         (has_item AND NOT coalesce(regexp_full_match(item_text, '[+-]?[0-9]+'), false)) AS bad_integer,
         ((has_item AND coalesce(regexp_full_match(item_text, '[+-]?[0-9]+'), false) AND order_item_id IS NULL)
          OR (has_price AND coalesce(regexp_full_match(price_text, '-?[0-9]+([.][0-9]+)?'), false) AND price IS NULL)
          OR (has_freight AND coalesce(regexp_full_match(freight_text, '-?[0-9]+([.][0-9]+)?'), false) AND freight_value IS NULL)) AS out_of_range,
         ((has_price AND NOT coalesce(regexp_full_match(price_text, '-?[0-9]+([.][0-9]+)?'), false))
          OR (has_freight AND NOT coalesce(regexp_full_match(freight_text, '-?[0-9]+([.][0-9]+)?'), false))) AS bad_number,
         (has_ship AND shipping_limit_date IS NULL) AS bad_timestamp,
         (coalesce(length(order_id) > 50, false) OR coalesce(length(product_id) > 50, false)
          OR coalesce(length(seller_id) > 50, false)) AS too_long
  FROM i_parsed
),
i_dups AS (
  SELECT export_id, order_id, order_item_id FROM i_judged
  WHERE has_key AND order_item_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
i_rows AS (
  SELECT j.*, (d.export_id IS NOT NULL) AS duplicate_key
  FROM i_judged j LEFT JOIN i_dups d
    ON d.export_id = j.export_id AND d.order_id IS NOT DISTINCT FROM j.order_id
   AND d.order_item_id = j.order_item_id AND j.has_key AND j.order_item_id IS NOT NULL
),
file_missing AS (
  SELECT export_id, feed, file_path,
         CASE feed
           WHEN 'customers_data.csv' THEN len(list_filter(['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'], lambda x: NOT list_contains(names, x)))
           WHEN 'orders_data.csv' THEN len(list_filter(['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'], lambda x: NOT list_contains(names, x)))
           ELSE len(list_filter(['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'], lambda x: NOT list_contains(names, x)))
         END AS missing_column
  FROM files
),
rule_counts AS (
  SELECT export_id, 'customers_data.csv' AS feed, count_if(duplicate_key) AS duplicate_key, count_if(bad_integer) AS bad_integer,
         0 AS bad_number, count_if(out_of_range) AS out_of_range, 0 AS bad_timestamp, count_if(too_long) AS too_long,
         count_if(has_key AND customer_id IS NULL) AS null_key
  FROM c_rows GROUP BY export_id
  UNION ALL
  SELECT export_id, 'orders_data.csv', count_if(duplicate_key), 0, 0, 0, count_if(bad_timestamp), count_if(too_long), 0
  FROM o_rows GROUP BY export_id
  UNION ALL
  SELECT export_id, 'order_items_data.csv', count_if(duplicate_key), count_if(bad_integer), count_if(bad_number),
         count_if(out_of_range), count_if(bad_timestamp), count_if(too_long), count_if(has_key AND order_id IS NULL)
  FROM i_rows GROUP BY export_id
),
verdicts AS (
  SELECT m.export_id, m.feed, m.missing_column,
         coalesce(r.duplicate_key, 0) AS duplicate_key, coalesce(r.bad_integer, 0) AS bad_integer,
         coalesce(r.bad_number, 0) AS bad_number, coalesce(r.out_of_range, 0) AS out_of_range,
         coalesce(r.bad_timestamp, 0) AS bad_timestamp, coalesce(r.too_long, 0) AS too_long,
         (m.missing_column = 0 AND coalesce(r.duplicate_key, 0) + coalesce(r.bad_integer, 0) + coalesce(r.bad_number, 0)
          + coalesce(r.out_of_range, 0) + coalesce(r.bad_timestamp, 0) + coalesce(r.too_long, 0) + coalesce(r.null_key, 0) = 0) AS passes
  FROM file_missing m LEFT JOIN rule_counts r ON r.export_id = m.export_id AND r.feed = m.feed
),
status AS (
  SELECT p.export_id, p.proceed,
         coalesce(bool_or(v.passes) FILTER (WHERE v.feed = 'customers_data.csv'), false) AS customers_ok,
         coalesce(bool_or(v.passes) FILTER (WHERE v.feed = 'orders_data.csv'), false) AS orders_ok,
         coalesce(bool_or(v.passes) FILTER (WHERE v.feed = 'order_items_data.csv'), false) AS items_ok
  FROM proceed p LEFT JOIN verdicts v ON v.export_id = p.export_id
  GROUP BY p.export_id, p.proceed
),
runs AS (
  SELECT export_id FROM status WHERE proceed AND customers_ok AND orders_ok AND items_ok
),
stg_customers AS (
  SELECT r.export_id, customer_id, customer_unique_id, zip_prefix AS customer_zip_code_prefix, customer_city, customer_state
  FROM c_rows r JOIN status s ON s.export_id = r.export_id AND s.proceed AND s.customers_ok
),
stg_orders AS (
  SELECT r.export_id, order_id, customer_id, order_status, p1 AS order_purchase_timestamp, p2 AS order_approved_at,
         p3 AS order_delivered_carrier_date, p4 AS order_delivered_customer_date, p5 AS order_estimated_delivery_date
  FROM o_rows r JOIN status s ON s.export_id = r.export_id AND s.proceed AND s.orders_ok
),
stg_items AS (
  SELECT r.export_id, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM i_rows r JOIN status s ON s.export_id = r.export_id AND s.proceed AND s.items_ok
),
run_customers AS (SELECT * FROM stg_customers WHERE export_id IN (SELECT export_id FROM runs)),
run_orders AS (SELECT * FROM stg_orders WHERE export_id IN (SELECT export_id FROM runs)),
run_items AS (SELECT * FROM stg_items WHERE export_id IN (SELECT export_id FROM runs)),
item_totals AS (
  SELECT export_id, order_id, count(*) AS num_items, sum(price) AS items_subtotal FROM run_items GROUP BY ALL
),
fact_rows AS (
  SELECT o.export_id, o.order_id, o.customer_id, CAST(o.order_purchase_timestamp AS DATE) AS order_date, o.order_status,
         CAST(coalesce(t.num_items, 0) AS INTEGER) AS num_items,
         CAST(coalesce(t.items_subtotal, 0) AS DECIMAL(12,2)) AS items_subtotal,
         CAST(coalesce(t.items_subtotal, 0) AS DECIMAL(12,2)) AS order_revenue,
         CAST(o.order_delivered_customer_date AS DATE) AS delivered_date
  FROM run_orders o LEFT JOIN item_totals t ON t.export_id = o.export_id AND t.order_id = o.order_id
),
cust_metrics AS (
  SELECT export_id, customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_id) AS total_orders, sum(order_revenue) AS total_revenue
  FROM fact_rows GROUP BY ALL
),
dim_rows AS (
  SELECT c.export_id, c.customer_id, c.customer_unique_id, c.customer_city AS city, c.customer_state AS state,
         m.first_order_date, m.last_order_date, CAST(coalesce(m.total_orders, 0) AS INTEGER) AS total_orders,
         CAST(coalesce(m.total_revenue, 0) AS DECIMAL(12,2)) AS total_revenue
  FROM run_customers c LEFT JOIN cust_metrics m ON m.export_id = c.export_id AND m.customer_id = c.customer_id
),
dim_first AS (SELECT customer_id, min(export_id) AS first_export FROM run_customers GROUP BY ALL),
orphan_orders AS (
  SELECT o.export_id, o.order_id, o.customer_id
  FROM run_orders o LEFT JOIN dim_first d ON d.customer_id = o.customer_id
  WHERE o.customer_id IS NOT NULL AND (d.first_export IS NULL OR d.first_export > o.export_id)
),
applied AS (
  SELECT export_id FROM runs WHERE export_id NOT IN (SELECT export_id FROM orphan_orders)
),
applied_facts AS (SELECT * FROM fact_rows WHERE export_id IN (SELECT export_id FROM applied)),
fact_first AS (SELECT order_id, min(export_id) AS first_export FROM applied_facts GROUP BY ALL),
applied_items AS (
  SELECT i.*, f.first_export AS parent_first FROM run_items i LEFT JOIN fact_first f ON f.order_id = i.order_id
  WHERE i.export_id IN (SELECT export_id FROM applied)
),
kept_items AS (SELECT * EXCLUDE (parent_first) FROM applied_items WHERE parent_first IS NOT NULL AND parent_first <= export_id),
orphan_items AS (SELECT * EXCLUDE (parent_first) FROM applied_items WHERE parent_first IS NULL OR parent_first > export_id),
dim_customer AS (
  SELECT * EXCLUDE (export_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY export_id DESC) AS rn FROM dim_rows) WHERE rn = 1
),
fact_order AS (
  SELECT * EXCLUDE (export_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY export_id DESC) AS rn FROM applied_facts) WHERE rn = 1
),
fact_order_item AS (
  SELECT order_id, order_item_id, product_id, seller_id, price FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY export_id DESC) AS rn FROM kept_items) WHERE rn = 1
),
dim_at_mart AS (
  SELECT * EXCLUDE (export_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY export_id DESC) AS rn
    FROM dim_rows WHERE export_id <= (SELECT max(export_id) FROM applied)) WHERE rn = 1
),
final_orders AS (
  SELECT f.order_id, f.order_date, f.order_status, f.num_items, f.items_subtotal, f.order_revenue, f.delivered_date,
         f.customer_id, d.customer_unique_id, d.city AS customer_city, d.state AS customer_state,
         d.first_order_date, d.last_order_date, d.total_orders, d.total_revenue
  FROM fact_order f LEFT JOIN dim_at_mart d ON d.customer_id = f.customer_id
)
