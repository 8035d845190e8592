WITH st AS (
  SELECT unit, batch_id, phase_end - phase_start AS batch_duration,
         avg(value) FILTER (WHERE sensor = 'temp1') AS avg_temp1
  FROM rip
  GROUP BY unit, batch_id, phase_end - phase_start
  HAVING count(*) FILTER (WHERE sensor = 'temp1') > 0 AND count(*) FILTER (WHERE sensor = 'temp2') > 0
     AND count(*) FILTER (WHERE sensor = 'ph1') > 0 AND count(*) FILTER (WHERE sensor = 'ph2') > 0
),
ok AS (SELECT * FROM st WHERE NOT isnan(avg_temp1)),
med AS (SELECT unit, count(*) AS n_in_unit, quantile_cont(avg_temp1, 0.5) AS median_temp1 FROM ok GROUP BY unit)
SELECT ok.unit, batch_id, batch_duration, avg_temp1,
       CAST(rank() OVER (PARTITION BY ok.unit ORDER BY avg_temp1 DESC) AS INTEGER) AS rank,
       n_in_unit, median_temp1, avg_temp1 - median_temp1 AS gap
FROM ok JOIN med USING (unit)
