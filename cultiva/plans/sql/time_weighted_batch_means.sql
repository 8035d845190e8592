WITH r AS (
  SELECT *, lead(ts) OVER (PARTITION BY batch_row_id, phase_row_id, sensor ORDER BY ts) AS next_ts
  FROM rip WHERE NOT isnan(value) AND sensor IN ('temp1', 'temp2', 'ph1', 'ph2')
),
w AS (SELECT *, (epoch_us(coalesce(next_ts, phase_end)) - epoch_us(ts)) / 1e6 AS wgt FROM r)
SELECT batch_row_id, phase_row_id, unit, batch_id, sensor,
       CASE WHEN sum(wgt) <> 0 THEN sum(value * wgt) / sum(wgt) END AS twa, sum(wgt) AS covered_seconds
FROM w GROUP BY batch_row_id, phase_row_id, unit, batch_id, sensor
