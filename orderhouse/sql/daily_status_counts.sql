-- Orders per purchase date and verbatim status.
WITH {{warehouse}}
SELECT order_date, order_status, count(*) AS orders FROM final_orders GROUP BY ALL
