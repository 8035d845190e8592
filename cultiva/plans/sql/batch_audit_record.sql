WITH b AS (
  SELECT DISTINCT id, unit, batch_id, start_date, end_date FROM prod_batch WHERE start_date <= end_date
),
inside AS (
  SELECT DISTINCT b.unit, b.batch_id, r.sensor, r.ts, r.value, r.source_file, r.loaded_at, r.loaded_at = c.last_load AS is_current
  FROM readings r
  JOIN (SELECT unit, sensor, ts, max(loaded_at) AS last_load FROM readings GROUP BY ALL) c USING (unit, sensor, ts)
  JOIN b ON b.unit = r.unit AND r.ts BETWEEN b.start_date AND b.end_date
),
loads AS (
  SELECT unit, batch_id, list({'source_file': source_file, 'loaded_at': loaded_at, 'n_readings': n, 'n_current': k} ORDER BY source_file, loaded_at) AS loads
  FROM (SELECT unit, batch_id, source_file, loaded_at, count(*) AS n, count(*) FILTER (is_current) AS k FROM inside GROUP BY ALL)
  GROUP BY ALL
),
sensors AS (
  SELECT unit, batch_id, list({'sensor': sensor, 'n_current': n, 'n_bad': k} ORDER BY sensor) AS sensors
  FROM (SELECT unit, batch_id, sensor, count(*) AS n, count(*) FILTER (isnan(value) OR value = -9999) AS k FROM inside WHERE is_current GROUP BY ALL)
  GROUP BY ALL
),
phases AS (
  SELECT unit, batch_id, list({'phase_start': phase_start, 'phase_end': phase_end, 'batch_phase': batch_phase}
                              ORDER BY phase_start NULLS FIRST, phase_end NULLS FIRST, batch_phase NULLS FIRST) AS phases
  FROM (SELECT DISTINCT m.unit, m.batch_id, phase_start, phase_end, batch_phase FROM matches m JOIN b ON b.id = m.batch_row_id)
  GROUP BY ALL
),
gaps AS (
  SELECT * FROM (SELECT unit, sensor, ts AS gap_start, lead(ts) OVER (PARTITION BY unit, sensor ORDER BY ts) AS gap_end FROM cur)
  WHERE gap_end > gap_start + INTERVAL 300 SECONDS
),
outages AS (
  SELECT unit, batch_id, list({'sensor': sensor, 'gap_start': gap_start, 'gap_end': gap_end} ORDER BY sensor, gap_start) AS outages
  FROM (SELECT DISTINCT b.unit, b.batch_id, sensor, gap_start, gap_end
        FROM gaps g JOIN b ON b.unit = g.unit AND gap_start < b.end_date AND gap_end > b.start_date)
  GROUP BY ALL
)
SELECT unit, batch_id, coalesce(phases, []) AS phases, coalesce(loads, []) AS loads, coalesce(sensors, []) AS sensors, coalesce(outages, []) AS outages
FROM (SELECT DISTINCT unit, batch_id FROM b)
LEFT JOIN phases USING (unit, batch_id) LEFT JOIN loads USING (unit, batch_id)
LEFT JOIN sensors USING (unit, batch_id) LEFT JOIN outages USING (unit, batch_id)
