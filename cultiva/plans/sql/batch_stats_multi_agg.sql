SELECT unit, batch_id, phase_end - phase_start AS batch_duration, sensor, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value, avg(value) AS avg_value
FROM rip WHERE sensor IN ('temp1', 'temp2', 'ph1', 'ph2')
GROUP BY unit, batch_id, phase_end - phase_start, sensor
