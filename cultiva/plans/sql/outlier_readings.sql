WITH r AS (
  SELECT *, avg(value) OVER g AS m, stddev_samp(value) OVER g AS s
  FROM rip WHERE NOT isnan(value)
  WINDOW g AS (PARTITION BY batch_row_id, phase_row_id, sensor)
)
SELECT batch_row_id, phase_row_id, unit, batch_id, sensor, ts, value, (value - m) / s AS z
FROM r WHERE s > 0 AND abs(value - m) > 4 * s
