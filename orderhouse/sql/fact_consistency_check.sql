-- Stored orders whose totals disagree with their stored lines.
WITH {{warehouse}}
SELECT f.order_id, f.num_items AS fact_num_items, coalesce(i.n, 0) AS item_rows, f.items_subtotal AS fact_subtotal,
       CAST(coalesce(i.s, 0) AS DECIMAL(20,2)) AS item_price_sum
FROM fact_order f LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS s FROM fact_order_item GROUP BY ALL) i
  ON i.order_id = f.order_id
WHERE f.num_items <> coalesce(i.n, 0) OR f.items_subtotal <> coalesce(i.s, 0)
