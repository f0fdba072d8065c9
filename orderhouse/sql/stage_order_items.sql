-- Typed lines of every passing items file of a runnable export.
WITH {{warehouse}}
SELECT * FROM stg_items
