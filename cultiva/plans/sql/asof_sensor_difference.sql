WITH t AS (SELECT c.unit, c.ts, c.value, m.sensor_type, m.channel FROM cur c JOIN sensor_map m USING (sensor)),
r2 AS (
  SELECT r.batch_row_id, r.phase_row_id, r.unit, r.batch_id, m.sensor_type, r.ts, r.value
  FROM rip r JOIN sensor_map m ON m.sensor = r.sensor AND m.channel = 2
)
SELECT r2.batch_row_id, r2.phase_row_id, r2.unit, r2.batch_id, r2.sensor_type, r2.ts AS ts_2,
       max(t1.ts) AS ts_1, arg_max(r2.value - t1.value, t1.ts) AS difference
FROM r2 JOIN t t1
  ON t1.channel = 1 AND t1.unit = r2.unit AND t1.sensor_type = r2.sensor_type
 AND t1.ts <= r2.ts AND t1.ts >= r2.ts - INTERVAL 120 SECOND
GROUP BY r2.batch_row_id, r2.phase_row_id, r2.unit, r2.batch_id, r2.sensor_type, r2.ts
