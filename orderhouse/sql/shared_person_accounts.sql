-- Persons with two or more stored accounts.
WITH {{warehouse}}
SELECT customer_unique_id, count(*) AS accounts, list_sort(list(customer_id)) AS customer_ids
FROM dim_customer WHERE customer_unique_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
