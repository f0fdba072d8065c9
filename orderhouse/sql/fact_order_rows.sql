-- Order fact rows each run submits.
WITH {{warehouse}}
SELECT * FROM fact_rows
