WITH m AS (
  SELECT * FROM matches WHERE batch_id = 'KAPL010000' AND batch_phase = 'cultivation'
),
d AS (
  SELECT m.batch_id, t2.sensor_type, date_trunc('minute', t2.ts + INTERVAL 30 SECOND) AS date,
         t2.value - t1.value AS difference
  FROM m
  JOIN typed t2 ON t2.unit = m.unit AND t2.channel = 2 AND t2.ts BETWEEN m.phase_start AND m.phase_end
  JOIN typed t1 ON t1.unit = m.unit AND t1.channel = 1 AND t1.sensor_type = t2.sensor_type
   AND date_trunc('minute', t1.ts + INTERVAL 30 SECOND) = date_trunc('minute', t2.ts + INTERVAL 30 SECOND)
)
SELECT t.batch_id, t.date, t.difference AS temp_difference, p.difference AS ph_difference
FROM d t JOIN d p ON t.sensor_type = 'temp' AND p.sensor_type = 'ph' AND t.batch_id = p.batch_id AND t.date = p.date
