SELECT unit, sensor, date_trunc('minute', ts + INTERVAL 30 SECOND) AS minute, count(*) AS n, avg(value) AS avg_value
FROM cur GROUP BY unit, sensor, date_trunc('minute', ts + INTERVAL 30 SECOND)
