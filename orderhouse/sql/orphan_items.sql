-- Staged lines each applied run drops for lack of a stored order.
WITH {{warehouse}}
SELECT export_id, order_id, order_item_id, product_id, seller_id, price FROM orphan_items
