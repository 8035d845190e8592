WITH ok AS (SELECT * FROM coerced WHERE ts IS NOT NULL AND value IS NOT NULL),
fresh AS (SELECT * FROM ok WHERE (unit, sensor, ts) NOT IN (SELECT (unit, sensor, ts) FROM readings)),
r AS (SELECT *, row_number() OVER (PARTITION BY unit, sensor, ts ORDER BY received_at, file_name, line_no) AS k FROM fresh)
SELECT unit, sensor, ts, value, file_name AS source_file, received_at AS loaded_at FROM r WHERE k = 1
