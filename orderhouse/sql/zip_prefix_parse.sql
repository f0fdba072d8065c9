-- Class and value of every distinct zip-prefix text.
SELECT zip_text,
       CASE WHEN zip_text NOT IN ('', 'NULL') AND regexp_full_match(zip_text, '[+-]?[0-9]+') THEN try_cast(zip_text AS INTEGER) END AS zip_prefix,
       CASE WHEN zip_text IN ('', 'NULL') THEN 'null_sentinel'
            WHEN regexp_full_match(zip_text, '[+-]?[0-9]+') THEN 'integer' ELSE 'invalid' END AS status
FROM (SELECT DISTINCT customer_zip_code_prefix AS zip_text FROM customer_feed WHERE customer_zip_code_prefix IS NOT NULL)
