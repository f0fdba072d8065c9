-- Order mart left by the replay; a first load, a repeated run, a restart or an incremental run must all end with it.
WITH {{warehouse}}
SELECT * FROM final_orders
