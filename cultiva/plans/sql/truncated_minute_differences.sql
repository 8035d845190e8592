WITH d AS (
  SELECT r.unit, r.batch_id, t1.sensor_type, date_trunc('minute', r.ts) AS date, r.value - t1.value AS difference
  FROM rip r JOIN typed t1
    ON t1.unit = r.unit AND t1.channel = 1
   AND t1.sensor_type = CASE r.sensor WHEN 'temp2' THEN 'temp' ELSE 'ph' END
   AND date_trunc('minute', t1.ts) = date_trunc('minute', r.ts)
  WHERE r.sensor IN ('temp2', 'ph2')
)
SELECT t.unit, t.batch_id, t.date, t.difference AS temp_difference, p.difference AS ph_difference
FROM d t JOIN d p
  ON t.sensor_type = 'temp' AND p.sensor_type = 'ph'
 AND t.unit = p.unit AND t.batch_id = p.batch_id AND t.date = p.date
