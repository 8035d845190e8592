SELECT file_name, line_no, unit, sensor, ts, value,
       CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN value IS NULL THEN 'bad_value' END AS violation
FROM coerced
