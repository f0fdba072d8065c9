-- Typed customers of every passing customers file of a runnable export.
WITH {{warehouse}}
SELECT * FROM stg_customers
