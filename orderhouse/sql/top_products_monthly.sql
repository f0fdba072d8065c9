-- Ten products with the highest line revenue per purchase month.
WITH {{warehouse}}
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, revenue, lines FROM (
  SELECT month, product_id, revenue, lines,
         row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id ASC) AS rank
  FROM (SELECT date_trunc('month', f.order_date)::DATE AS month, i.product_id,
               CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
        FROM fact_order_item i JOIN fact_order f ON f.order_id = i.order_id GROUP BY ALL))
WHERE rank <= 10
