-- Orders and revenue in exports that were not applied, bad values read as NULL or zero.
WITH {{warehouse}},
held AS (
  SELECT export_id, CASE WHEN NOT proceed THEN 'skipped' WHEN export_id NOT IN (SELECT export_id FROM runs) THEN 'staging_failed'
         ELSE 'fact_order_failed' END AS outcome
  FROM status WHERE export_id NOT IN (SELECT export_id FROM applied)),
dates AS (
  SELECT export_id, order_id, min(CAST({{ts:t1}} AS DATE)) AS order_date
  FROM o_bound WHERE export_id IN (SELECT export_id FROM held) GROUP BY ALL),
lines AS (
  SELECT DISTINCT export_id, order_id, item_text, product_id, seller_id, ship_text, price_text, freight_text
  FROM i_bound WHERE export_id IN (SELECT export_id FROM held)),
sums AS (
  SELECT export_id, order_id, count(*) AS lines,
         sum(CASE WHEN regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?') THEN coalesce(try_cast(price_text AS DECIMAL(10,2)), 0) ELSE 0 END) AS revenue
  FROM lines GROUP BY ALL)
SELECT export_id, order_id, outcome, order_date, coalesce(lines, 0) AS lines, coalesce(revenue, 0) AS revenue,
       order_id IN (SELECT order_id FROM fact_order WHERE order_id IS NOT NULL) AS stored
FROM (SELECT * FROM dates FULL JOIN sums USING (export_id, order_id)) JOIN held USING (export_id) WHERE order_id IS NOT NULL
