-- Persons scored by the share of all ordering persons that are strictly worse.
WITH {{warehouse}},
persons AS (
  SELECT d.customer_unique_id, max(f.order_date) AS last_date, count(DISTINCT f.order_id) AS orders, sum(f.order_revenue) AS revenue
  FROM fact_order f JOIN dim_customer d USING (customer_id) WHERE d.customer_unique_id IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_date) - 1 AS older,
         rank() OVER (ORDER BY orders) - 1 AS fewer, rank() OVER (ORDER BY revenue) - 1 AS less
  FROM persons)
SELECT customer_unique_id, date_diff('day', last_date, (SELECT max(order_date) FROM fact_order)) AS recency_days, orders,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, 1 + 5 * older // n AS r_score, 1 + 5 * fewer // n AS f_score, 1 + 5 * less // n AS m_score
FROM ranked
