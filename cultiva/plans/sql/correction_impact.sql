WITH both_views AS (
  SELECT unit, sensor, ts, arg_max(value, loaded_at) AS value, arg_min(value, loaded_at) AS first_value
  FROM readings WHERE sensor IN ('temp1', 'temp2', 'ph1', 'ph2') GROUP BY unit, sensor, ts
),
r AS (
  SELECT pc.unit, pc.batch_id, pc.phase_start, pc.phase_end, b.sensor, b.value, b.first_value
  FROM pc JOIN both_views b ON b.unit = pc.unit AND b.ts BETWEEN pc.phase_start AND pc.phase_end
)
SELECT unit, batch_id, phase_end - phase_start AS batch_duration, sensor, count(*) AS n,
       count(*) FILTER (WHERE value IS DISTINCT FROM first_value) AS n_changed,
       avg(first_value) AS first_mean, avg(value) AS current_mean, avg(value) - avg(first_value) AS change
FROM r GROUP BY unit, batch_id, phase_end - phase_start, sensor
