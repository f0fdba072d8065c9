-- Stored customers per verbatim state and city.
WITH {{warehouse}}
SELECT state, city, count(*) AS customers FROM dim_customer GROUP BY ALL
