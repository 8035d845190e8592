WITH spans AS (
  SELECT unit, batch_id, phase_end - phase_start AS batch_duration, phase_start, phase_end, batch_row_id, phase_row_id FROM pc
),
stored AS (
  SELECT DISTINCT p.*, r.sensor, r.ts, r.value, r.loaded_at
  FROM spans p JOIN readings r ON r.unit = p.unit AND r.ts BETWEEN p.phase_start AND p.phase_end
),
versions AS (
  SELECT *, lag(value) OVER w AS old_value,
         lead(loaded_at) OVER w AS replaced_at
  FROM stored WINDOW w AS (PARTITION BY batch_row_id, phase_row_id, sensor, ts ORDER BY loaded_at)
),
changes AS (
  SELECT unit, batch_id, batch_duration, loaded_at AS valid_from,
         count(DISTINCT (sensor, ts)) FILTER (old_value IS NULL) AS n_added,
         count(DISTINCT (sensor, ts)) FILTER (old_value IS NOT NULL) AS n_changed
  FROM versions WHERE old_value IS NULL OR old_value <> value GROUP BY ALL
),
states AS (
  SELECT c.*,
         avg(v.value) FILTER (sensor = 'temp1') AS avg_temp1, avg(v.value) FILTER (sensor = 'temp2') AS avg_temp2,
         avg(v.value) FILTER (sensor = 'ph1') AS avg_ph1, avg(v.value) FILTER (sensor = 'ph2') AS avg_ph2
  FROM changes c JOIN versions v
    ON v.unit = c.unit AND v.batch_id = c.batch_id AND v.batch_duration = c.batch_duration
   AND v.loaded_at <= c.valid_from AND (v.replaced_at IS NULL OR v.replaced_at > c.valid_from)
  GROUP BY ALL
)
SELECT unit, batch_id, batch_duration, (row_number() OVER w)::INT AS revision, valid_from, lead(valid_from) OVER w AS valid_to,
       n_added, n_changed, avg_temp1, avg_temp2, avg_ph1, avg_ph2
FROM states
WHERE avg_temp1 IS NOT NULL AND avg_temp2 IS NOT NULL AND avg_ph1 IS NOT NULL AND avg_ph2 IS NOT NULL
WINDOW w AS (PARTITION BY unit, batch_id, batch_duration ORDER BY valid_from)
