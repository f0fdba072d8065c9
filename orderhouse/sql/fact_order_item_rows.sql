-- Staged lines each applied run loads because their order is stored.
WITH {{warehouse}}
SELECT export_id, order_id, order_item_id, product_id, seller_id, price FROM kept_items
