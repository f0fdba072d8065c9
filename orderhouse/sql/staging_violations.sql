-- Per landed file and rule, rows breaking the rule (missing_column counts absent columns).
WITH {{warehouse}}
SELECT export_id, feed, rule, violating_rows FROM (
  UNPIVOT (SELECT export_id, feed, missing_column, duplicate_key, bad_integer, bad_number, out_of_range, bad_timestamp, too_long FROM verdicts)
  ON missing_column, duplicate_key, bad_integer, bad_number, out_of_range, bad_timestamp, too_long
  INTO NAME rule VALUE violating_rows)
WHERE violating_rows > 0
