WITH means AS (
  SELECT left(batch_id, 2) AS product, sensor, unit, batch_id, phase_start, avg(value) AS mean_value
  FROM (SELECT DISTINCT unit, batch_id, phase_start, sensor, ts, value FROM rip)
  WHERE NOT isnan(value) AND value <> -9999
  GROUP BY ALL
),
steps AS (
  SELECT *, abs(mean_value - lag(mean_value) OVER (PARTITION BY product, sensor ORDER BY phase_start, unit, batch_id)) AS step FROM means
),
charts AS (SELECT product, sensor, avg(mean_value) AS centre, avg(step) / 1.128 AS sigma FROM steps GROUP BY ALL),
points AS (
  SELECT *, (mean_value - centre) * side AS off,
         row_number() OVER (PARTITION BY product, sensor, side ORDER BY phase_start, unit, batch_id) AS place
  FROM means JOIN charts USING (product, sensor), (VALUES (1), (-1)) s(side)
  WHERE sigma > 0
),
met AS (
  SELECT p.*, r.rule
  FROM points p, (VALUES (1, 3, 0, 0), (2, 2, 1, 2), (3, 1, 3, 4), (4, 0, 7, 7)) r(rule, sigmas, least, look_back)
  WHERE off > sigmas * sigma
    AND (SELECT count(*) FROM points b
         WHERE b.product = p.product AND b.sensor = p.sensor AND b.side = p.side
           AND b.place BETWEEN p.place - look_back AND p.place - 1 AND b.off > sigmas * b.sigma) >= least
)
SELECT product, sensor, unit, batch_id, phase_start, rule, mean_value, centre, sigma FROM met
