-- Stored city spellings merged when they agree but for case, spacing and accent encoding.
WITH {{warehouse}},
sales AS (SELECT customer_id, count(*) AS orders, sum(order_revenue) AS revenue FROM fact_order GROUP BY 1),
cleaned AS (
  SELECT city AS stored, nullif(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g')), '') AS clean,
         upper(nullif(trim(regexp_replace(nfc_normalize(state), '\s+', ' ', 'g')), '')) AS state, orders, revenue
  FROM dim_customer LEFT JOIN sales USING (customer_id)),
counted AS (SELECT *, count(*) OVER (PARTITION BY state, clean) AS n FROM cleaned)
SELECT state, first(clean ORDER BY n DESC, clean) AS city,
       coalesce(list_sort(list(DISTINCT stored) FILTER (stored IS NOT NULL)), []) AS spellings, count(*) AS customers,
       coalesce(sum(orders), 0) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM counted GROUP BY state, upper(clean)
