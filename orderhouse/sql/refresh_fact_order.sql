-- Order fact after replaying every export.
WITH {{warehouse}}
SELECT * FROM fact_order
