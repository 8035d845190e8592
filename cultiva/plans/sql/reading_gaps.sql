WITH n AS (SELECT unit, sensor, ts, lead(ts) OVER (PARTITION BY unit, sensor ORDER BY ts) AS next_ts FROM cur)
SELECT unit, sensor, ts AS gap_start, next_ts AS gap_end, (epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM n WHERE epoch_us(next_ts) - epoch_us(ts) > 300000000
