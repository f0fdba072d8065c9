-- The five mart checks in order.
WITH {{warehouse}}
, c AS (SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS v1, coalesce(count_if(order_id IS NULL), 0) AS v2,
               coalesce(count_if(customer_id IS NULL), 0) AS v3, coalesce(count_if(num_items < 0), 0) AS v4, coalesce(count_if(order_revenue < 0), 0) AS v5
        FROM final_orders),
r AS (SELECT 1 AS position, 'not_empty' AS rule, v1 AS violations FROM c UNION ALL
      SELECT 2, 'order_id_not_null', v2 FROM c UNION ALL SELECT 3, 'customer_id_not_null', v3 FROM c UNION ALL
      SELECT 4, 'num_items_non_negative', v4 FROM c UNION ALL SELECT 5, 'order_revenue_non_negative', v5 FROM c)
SELECT CAST(position AS INTEGER) AS position, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed,
       coalesce(position = (SELECT min(position) FROM r WHERE violations > 0), false) AS first_failure
FROM r
