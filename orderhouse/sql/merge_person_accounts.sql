-- The mart with each person's accounts merged into the one that ordered last.
WITH {{warehouse}},
accounts AS (
  SELECT d.*, (SELECT max(order_date) FROM fact_order f WHERE f.customer_id = d.customer_id) AS latest FROM dim_customer d),
people AS (
  SELECT *, CASE WHEN coalesce(customer_unique_id, '') = '' THEN customer_id ELSE 'person ' || customer_unique_id END AS person FROM accounts),
merged AS (
  SELECT person, customer_id, customer_unique_id, city, state,
         min(first_order_date) OVER p AS first_order_date, max(last_order_date) OVER p AS last_order_date,
         sum(total_orders) OVER p AS total_orders, sum(total_revenue) OVER p AS total_revenue
  FROM people WINDOW p AS (PARTITION BY person)
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY latest DESC NULLS LAST, customer_id) = 1)
SELECT f.order_id, f.order_date, f.order_status, f.num_items, f.items_subtotal, f.order_revenue, f.delivered_date,
       m.customer_id, m.customer_unique_id, m.city AS customer_city, m.state AS customer_state,
       m.first_order_date, m.last_order_date, m.total_orders, m.total_revenue
FROM fact_order f LEFT JOIN people p ON p.customer_id = f.customer_id LEFT JOIN merged m ON m.person = p.person
