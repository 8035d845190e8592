WITH a AS (
  SELECT unit, batch_id, sensor, phase_end - phase_start AS d, avg(value) AS v
  FROM rip GROUP BY unit, batch_id, sensor, phase_end - phase_start
)
SELECT t1.unit, t1.batch_id, t1.d AS batch_duration, t1.v AS avg_temp1, t2.v AS avg_temp2,
       p1.v AS avg_ph1, p2.v AS avg_ph2
FROM a t1
JOIN a t2 ON t2.sensor = 'temp2' AND t1.unit = t2.unit AND t1.batch_id = t2.batch_id
JOIN a p1 ON p1.sensor = 'ph1' AND t1.unit = p1.unit AND t1.batch_id = p1.batch_id
JOIN a p2 ON p2.sensor = 'ph2' AND t1.unit = p2.unit AND t1.batch_id = p2.batch_id
WHERE t1.sensor = 'temp1'
