WITH readings_once AS (
  SELECT DISTINCT unit, batch_id, phase_start, sensor, ts, value FROM rip WHERE NOT isnan(value) AND value <> -9999
),
curves AS (
  SELECT unit, batch_id, phase_start, sensor, floor(epoch(ts - phase_start) / 60)::BIGINT AS offset_min, avg(value) AS value
  FROM readings_once GROUP BY ALL
),
others AS (
  SELECT c.unit, c.batch_id, c.phase_start, c.sensor, c.offset_min, c.value, avg(o.value) AS mean, stddev_samp(o.value) AS spread
  FROM curves c JOIN curves o
    ON o.sensor = c.sensor AND o.offset_min = c.offset_min AND left(o.batch_id, 2) = left(c.batch_id, 2)
   AND (o.unit <> c.unit OR o.batch_id <> c.batch_id)
  GROUP BY ALL HAVING count(*) >= 5
),
outside AS (
  SELECT *, (value - mean) / spread AS z FROM others WHERE spread > 0 AND abs(value - mean) > 3 * spread
),
runs AS (
  SELECT *, offset_min - row_number() OVER (PARTITION BY unit, batch_id, phase_start, sensor ORDER BY offset_min) AS run FROM outside
)
SELECT unit, batch_id, phase_start, sensor, min(offset_min) AS first_min, max(offset_min) AS last_min, arg_max(z, abs(z)) AS peak_z
FROM runs GROUP BY unit, batch_id, phase_start, sensor, run
