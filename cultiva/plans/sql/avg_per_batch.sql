SELECT unit, batch_id, phase_end - phase_start AS batch_duration, avg(value) AS avg_value, count(*) AS n
FROM rip WHERE sensor = 'temp1'
GROUP BY unit, batch_id, phase_end - phase_start
