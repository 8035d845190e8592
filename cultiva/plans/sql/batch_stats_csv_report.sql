WITH st AS (
  SELECT unit, batch_id, epoch_us(phase_end) // 1000000 - epoch_us(phase_start) // 1000000 AS s,
         avg(value) FILTER (WHERE sensor = 'temp1') AS avg_temp1,
         avg(value) FILTER (WHERE sensor = 'temp2') AS avg_temp2,
         avg(value) FILTER (WHERE sensor = 'ph1') AS avg_ph1,
         avg(value) FILTER (WHERE sensor = 'ph2') AS avg_ph2
  FROM rip
  GROUP BY unit, batch_id, phase_end - phase_start, epoch_us(phase_end) // 1000000 - epoch_us(phase_start) // 1000000
  HAVING count(*) FILTER (WHERE sensor = 'temp1') > 0 AND count(*) FILTER (WHERE sensor = 'temp2') > 0
     AND count(*) FILTER (WHERE sensor = 'ph1') > 0 AND count(*) FILTER (WHERE sensor = 'ph2') > 0
)
SELECT unit, batch_id, printf('%d days %02d:%02d:%02d', s // 86400, (s % 86400) // 3600, (s % 3600) // 60, s % 60)
         AS batch_duration,
       CASE WHEN NOT isnan(avg_temp1) THEN avg_temp1 END AS avg_temp1,
       CASE WHEN NOT isnan(avg_temp2) THEN avg_temp2 END AS avg_temp2,
       CASE WHEN NOT isnan(avg_ph1) THEN avg_ph1 END AS avg_ph1,
       CASE WHEN NOT isnan(avg_ph2) THEN avg_ph2 END AS avg_ph2
FROM st
