WITH c AS (
  SELECT batch_row_id, phase_row_id,
         count(*) FILTER (WHERE sensor = 'temp1') AS n_temp1, count(*) FILTER (WHERE sensor = 'temp2') AS n_temp2,
         count(*) FILTER (WHERE sensor = 'ph1') AS n_ph1, count(*) FILTER (WHERE sensor = 'ph2') AS n_ph2
  FROM rip GROUP BY batch_row_id, phase_row_id
)
SELECT pc.batch_row_id, pc.phase_row_id, pc.unit, pc.batch_id,
       coalesce(n_temp1, 0) AS n_temp1, coalesce(n_temp2, 0) AS n_temp2,
       coalesce(n_ph1, 0) AS n_ph1, coalesce(n_ph2, 0) AS n_ph2,
       coalesce(n_temp1, 0) > 0 AND coalesce(n_temp2, 0) > 0 AND coalesce(n_ph1, 0) > 0
         AND coalesce(n_ph2, 0) > 0 AS complete
FROM pc LEFT JOIN c USING (batch_row_id, phase_row_id)
