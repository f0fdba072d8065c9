-- Lines dropped by each applied run per seller, and whether their order was stored later.
WITH {{warehouse}},
staged AS (
  SELECT export_id, seller_id, count(*) AS staged_lines FROM run_items
  WHERE export_id IN (SELECT export_id FROM applied) GROUP BY ALL),
dropped AS (
  SELECT export_id, seller_id, count(*) AS orphan_lines, sum(price) AS orphan_price,
         count(*) FILTER (order_id IN (SELECT order_id FROM fact_order WHERE order_id IS NOT NULL)) AS ahead_lines
  FROM orphan_items GROUP BY ALL)
SELECT d.export_id, d.seller_id, staged_lines, orphan_lines, ahead_lines, orphan_price
FROM dropped d JOIN staged s ON s.export_id = d.export_id AND s.seller_id IS NOT DISTINCT FROM d.seller_id
