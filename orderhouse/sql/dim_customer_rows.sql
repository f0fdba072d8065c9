-- Customer dimension rows each run submits.
WITH {{warehouse}}
SELECT * FROM dim_rows
