-- Per first-order month: accounts and the share with two or more stored orders.
WITH {{warehouse}}
SELECT first_month, count(*) AS customers, count_if(n >= 2) AS repeaters, count_if(n >= 2) / count(*) AS repeat_share
FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS first_month, count(DISTINCT order_id) AS n
      FROM fact_order WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
