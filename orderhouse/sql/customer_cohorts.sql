-- Accounts active per month by the month of their first stored order.
WITH {{warehouse}}
, firsts AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM fact_order
             WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT c.cohort_month,
       CAST((year(date_trunc('month', f.order_date)) - year(c.cohort_month)) * 12
            + month(f.order_date) - month(c.cohort_month) AS INTEGER) AS month_offset,
       count(DISTINCT f.customer_id) AS customers
FROM fact_order f JOIN firsts c ON c.customer_id = f.customer_id GROUP BY ALL
