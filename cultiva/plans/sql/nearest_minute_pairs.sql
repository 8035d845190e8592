WITH t AS (
  SELECT c.unit, c.ts, c.value, m.sensor_type, m.channel,
         date_trunc('minute', c.ts + INTERVAL 30 SECOND) AS date
  FROM cur c JOIN sensor_map m USING (sensor)
)
SELECT t2.unit, t2.sensor_type, t2.date, t1.ts AS ts_1, t2.ts AS ts_2, t2.value - t1.value AS difference
FROM t t2 JOIN t t1
  ON t2.channel = 2 AND t1.channel = 1 AND t1.unit = t2.unit AND t1.sensor_type = t2.sensor_type AND t1.date = t2.date
