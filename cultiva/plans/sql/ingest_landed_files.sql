WITH kinds AS (
  SELECT h.*, h.kind IN (SELECT file_suffix FROM sensor_map) AS is_sensor FROM hdr h
),
file_rules AS (
  SELECT file_name, 1 AS line_no,
         CASE WHEN NOT is_sensor AND kind NOT IN ('batch_info', 'batch_phase') THEN 'unknown_kind'
              WHEN is_sensor AND NOT (list_contains(header, 'timestamp') AND list_contains(header, 'value')) THEN 'missing_column'
              WHEN kind = 'batch_info' AND NOT (list_contains(header, 'StartDate') AND list_contains(header, 'EndDate')
                                                AND list_contains(header, 'BatchID')) THEN 'missing_column'
              WHEN kind = 'batch_phase' AND NOT (list_contains(header, 'StartDate') AND list_contains(header, 'EndDate')
                                                 AND list_contains(header, 'BatchPhase')) THEN 'missing_column'
         END AS rule
  FROM kinds
),
ts_rules AS (SELECT file_name, line_no, 'bad_timestamp' AS rule FROM coerced WHERE ts IS NULL),
val_rules AS (SELECT file_name, line_no, 'bad_value' AS rule FROM coerced WHERE value IS NULL),
ok AS (SELECT * FROM coerced WHERE ts IS NOT NULL),
stored AS (SELECT DISTINCT unit, sensor, ts, true AS hit FROM readings),
dup AS (
  SELECT file_name, line_no, 'duplicate_key' AS rule
  FROM (SELECT ok.*, s.hit, count(*) OVER (PARTITION BY ok.unit, ok.sensor, ok.ts) AS n
        FROM ok LEFT JOIN stored s USING (unit, sensor, ts))
  WHERE hit OR n > 1
),
iv AS (
  SELECT h.kind, b.file_name, b.line_no,
         b.fields[list_position(h.header, 'StartDate')] AS s, b.fields[list_position(h.header, 'EndDate')] AS e,
         b.fields[list_position(h.header, 'BatchID')] AS bid
  FROM body b JOIN hdr h USING (file_name)
  WHERE h.kind IN ('batch_info', 'batch_phase') AND list_contains(h.header, 'StartDate')
    AND list_contains(h.header, 'EndDate')
    AND list_contains(h.header, CASE WHEN h.kind = 'batch_info' THEN 'BatchID' ELSE 'BatchPhase' END)
),
iv_rules AS (
  SELECT file_name, line_no, 'bad_timestamp' AS rule FROM iv
  WHERE (s IS NOT NULL AND s <> '' AND NOT coalesce(regexp_matches(s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                                                   AND TRY_CAST(s AS TIMESTAMP) IS NOT NULL, false))
     OR (e IS NOT NULL AND e <> '' AND NOT coalesce(regexp_matches(e, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                                                   AND TRY_CAST(e AS TIMESTAMP) IS NOT NULL, false))
  UNION ALL
  SELECT file_name, line_no, 'id_too_long' FROM iv WHERE kind = 'batch_info' AND length(bid) > 10
)
SELECT file_name, line_no, rule FROM file_rules WHERE rule IS NOT NULL
UNION ALL SELECT * FROM ts_rules
UNION ALL SELECT * FROM val_rules
UNION ALL SELECT * FROM dup
UNION ALL SELECT * FROM iv_rules
