WITH c AS (
  SELECT batch_row_id, phase_row_id,
         count(*) FILTER (WHERE sensor = 'temp1') AS n_temp1, count(*) FILTER (WHERE sensor = 'temp2') AS n_temp2,
         count(*) FILTER (WHERE sensor = 'ph1') AS n_ph1, count(*) FILTER (WHERE sensor = 'ph2') AS n_ph2
  FROM rip GROUP BY batch_row_id, phase_row_id
),
cov AS (
  SELECT pc.unit, pc.batch_id, coalesce(n_temp1, 0) AS t1, coalesce(n_temp2, 0) AS t2,
         coalesce(n_ph1, 0) AS p1, coalesce(n_ph2, 0) AS p2
  FROM pc LEFT JOIN c USING (batch_row_id, phase_row_id)
),
stats AS (
  SELECT unit, batch_id FROM rip
  GROUP BY unit, batch_id, phase_end - phase_start
  HAVING count(*) FILTER (WHERE sensor = 'temp1') > 0 AND count(*) FILTER (WHERE sensor = 'temp2') > 0
     AND count(*) FILTER (WHERE sensor = 'ph1') > 0 AND count(*) FILTER (WHERE sensor = 'ph2') > 0
),
agg AS (
  SELECT unit, batch_id, count(*) AS n_phases, sum(t1) AS t1, sum(t2) AS t2, sum(p1) AS p1, sum(p2) AS p2
  FROM cov GROUP BY unit, batch_id
)
SELECT unit, batch_id,
       list_filter([CASE WHEN t1 = 0 THEN 'temp1' END, CASE WHEN t2 = 0 THEN 'temp2' END,
                    CASE WHEN p1 = 0 THEN 'ph1' END, CASE WHEN p2 = 0 THEN 'ph2' END], lambda x: x IS NOT NULL)
         AS missing_sensors,
       n_phases
FROM agg WHERE (unit, batch_id) NOT IN (SELECT (unit, batch_id) FROM stats)
