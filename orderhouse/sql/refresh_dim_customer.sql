-- Customer dimension after replaying every export.
WITH {{warehouse}}
SELECT * FROM dim_customer
