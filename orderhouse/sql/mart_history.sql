-- The mart as every applied run left it, reduced to the runs at which an order's row changed.
WITH {{warehouse}},
facts AS (
  SELECT a.export_id AS run, f.* EXCLUDE (export_id) FROM applied a JOIN applied_facts f ON f.export_id <= a.export_id
  QUALIFY row_number() OVER (PARTITION BY a.export_id, f.order_id ORDER BY f.export_id DESC) = 1),
dims AS (
  SELECT a.export_id AS run, d.* EXCLUDE (export_id) FROM applied a JOIN dim_rows d ON d.export_id <= a.export_id
  QUALIFY row_number() OVER (PARTITION BY a.export_id, d.customer_id ORDER BY d.export_id DESC) = 1),
marts AS (
  SELECT f.run, {order_date: order_date, order_status: order_status, num_items: num_items, items_subtotal: items_subtotal,
         order_revenue: order_revenue, delivered_date: delivered_date, customer_id: f.customer_id,
         customer_unique_id: customer_unique_id, customer_city: city, customer_state: state, first_order_date: first_order_date,
         last_order_date: last_order_date, total_orders: total_orders, total_revenue: total_revenue} AS m, order_id
  FROM facts f LEFT JOIN dims d ON d.run = f.run AND d.customer_id = f.customer_id),
starts AS (
  SELECT * FROM marts WINDOW w AS (PARTITION BY order_id ORDER BY run)
  QUALIFY row_number() OVER w = 1 OR lag(m) OVER w IS DISTINCT FROM m)
SELECT order_id, run AS valid_from_export, lead(run) OVER w AS valid_to_export, lead(run) OVER w IS NULL AS is_current, unnest(m)
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY run)
