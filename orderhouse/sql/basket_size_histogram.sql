-- Stored orders per line count.
WITH {{warehouse}}
SELECT num_items, count(*) AS orders FROM fact_order GROUP BY ALL
