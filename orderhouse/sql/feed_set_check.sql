-- Per export: required feed files without a manifest row, and whether the run may proceed.
SELECT export_id,
       list_sort(list_filter(['customers_data.csv', 'order_items_data.csv', 'orders_data.csv'], lambda f: NOT list_contains(feeds, f))) AS missing,
       len(list_filter(['customers_data.csv', 'order_items_data.csv', 'orders_data.csv'], lambda f: NOT list_contains(feeds, f))) = 0 AS proceed
FROM (SELECT export_id, list(feed) AS feeds FROM feed_manifest GROUP BY export_id)
