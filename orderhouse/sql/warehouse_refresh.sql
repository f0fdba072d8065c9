-- Order mart after replaying every export.
WITH {{warehouse}}
SELECT * FROM final_orders
