SELECT unit, batch_id, phase_end - phase_start AS batch_duration,
       avg(value) FILTER (WHERE sensor = 'temp1') AS avg_temp1,
       avg(value) FILTER (WHERE sensor = 'temp2') AS avg_temp2,
       avg(value) FILTER (WHERE sensor = 'ph1') AS avg_ph1,
       avg(value) FILTER (WHERE sensor = 'ph2') AS avg_ph2
FROM rip
GROUP BY unit, batch_id, phase_end - phase_start
HAVING count(*) FILTER (WHERE sensor = 'temp1') > 0 AND count(*) FILTER (WHERE sensor = 'temp2') > 0
   AND count(*) FILTER (WHERE sensor = 'ph1') > 0 AND count(*) FILTER (WHERE sensor = 'ph2') > 0
