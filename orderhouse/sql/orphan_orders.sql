-- Staged orders whose customer is not in the dimension when the fact is loaded.
WITH {{warehouse}}
SELECT * FROM orphan_orders
