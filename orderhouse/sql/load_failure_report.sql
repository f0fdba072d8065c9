-- What stopped or marred each export's load, by step.
WITH {{warehouse}},
feeds AS (SELECT unnest(['customers_data.csv', 'orders_data.csv', 'order_items_data.csv']) AS feed),
ready AS (SELECT export_id FROM status WHERE proceed),
marts AS (
  SELECT a.export_id AS run, f.* EXCLUDE (export_id) FROM applied a JOIN applied_facts f ON f.export_id <= a.export_id
  QUALIFY row_number() OVER (PARTITION BY a.export_id, f.order_id ORDER BY f.export_id DESC) = 1),
checks AS (
  SELECT a.export_id, CASE WHEN count(m.run) = 0 THEN 1 ELSE 0 END AS v1, count(*) FILTER (m.run IS NOT NULL AND order_id IS NULL) AS v2,
         count(*) FILTER (m.run IS NOT NULL AND customer_id IS NULL) AS v3, count(*) FILTER (num_items < 0) AS v4, count(*) FILTER (order_revenue < 0) AS v5
  FROM applied a LEFT JOIN marts m ON m.run = a.export_id GROUP BY 1)
SELECT e.export_id, 'feed_check' AS step, feed AS subject, 'missing_file' AS rule, NULL AS bad_rows
FROM (SELECT DISTINCT export_id FROM feed_manifest) e, feeds
WHERE NOT EXISTS (SELECT 1 FROM feed_manifest m WHERE m.export_id = e.export_id AND m.feed = feeds.feed)
UNION ALL
SELECT export_id, 'staging', feed, rule, violating_rows FROM (
  UNPIVOT (SELECT export_id, feed, missing_column, duplicate_key, bad_integer, bad_number, out_of_range, bad_timestamp, too_long FROM verdicts)
  ON missing_column, duplicate_key, bad_integer, bad_number, out_of_range, bad_timestamp, too_long INTO NAME rule VALUE violating_rows)
WHERE violating_rows > 0 AND export_id IN (SELECT export_id FROM ready)
UNION ALL
SELECT export_id, 'staging', 'customers_data.csv', 'null_key', count(*) FROM c_bound
WHERE has_key AND customer_id IS NULL AND export_id IN (SELECT export_id FROM ready) GROUP BY export_id
UNION ALL
SELECT export_id, 'staging', 'order_items_data.csv', 'null_key', count(*) FROM i_bound
WHERE has_key AND order_id IS NULL AND export_id IN (SELECT export_id FROM ready) GROUP BY export_id
UNION ALL
SELECT export_id, 'fact_order', 'fact_order', 'unknown_customer', count(*) FROM orphan_orders GROUP BY export_id
UNION ALL
SELECT export_id, 'validation', 'final_orders',
       CASE WHEN v1 > 0 THEN 'not_empty' WHEN v2 > 0 THEN 'order_id_not_null' WHEN v3 > 0 THEN 'customer_id_not_null'
            WHEN v4 > 0 THEN 'num_items_non_negative' ELSE 'order_revenue_non_negative' END,
       CASE WHEN v1 > 0 THEN v1 WHEN v2 > 0 THEN v2 WHEN v3 > 0 THEN v3 WHEN v4 > 0 THEN v4 ELSE v5 END
FROM checks WHERE v1 + v2 + v3 + v4 + v5 > 0
