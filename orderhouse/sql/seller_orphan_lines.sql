-- Per seller: staged lines dropped for lack of a stored order, beside lines loaded.
WITH {{warehouse}}
, dropped AS (SELECT seller_id, count(*) AS orphan_lines, CAST(sum(price) AS DECIMAL(20,2)) AS orphan_value
              FROM orphan_items GROUP BY ALL),
loaded AS (SELECT seller_id, count(*) AS loaded_lines FROM kept_items GROUP BY ALL)
SELECT d.seller_id, d.orphan_lines, d.orphan_value, coalesce(l.loaded_lines, 0) AS loaded_lines,
       d.orphan_lines / (d.orphan_lines + coalesce(l.loaded_lines, 0)) AS orphan_share
FROM dropped d LEFT JOIN loaded l ON l.seller_id = d.seller_id
