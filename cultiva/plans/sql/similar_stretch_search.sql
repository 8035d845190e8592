WITH c AS (SELECT unit, epoch_us(ts) AS us, value FROM cur WHERE sensor = 'temp1' AND NOT isnan(value) AND value <> -9999),
n AS (
  SELECT *, lead(us) OVER w AS next_us, lead(value) OVER w AS next_value FROM c WINDOW w AS (PARTITION BY unit ORDER BY us)
),
g AS (
  SELECT *, unnest(generate_series((us + 59999999) // 60000000, (next_us + 59999999) // 60000000 - 1)) AS m
  FROM n WHERE next_us - us <= 600000000
  UNION ALL
  SELECT *, us // 60000000 FROM n WHERE us % 60000000 = 0 AND (next_us IS NULL OR next_us - us > 600000000)
),
grid AS (
  SELECT unit, m, CASE WHEN m * 60000000 = us THEN value ELSE value + (next_value - value) * (m * 60000000 - us) / (next_us - us) END AS v
  FROM g
),
first AS (SELECT epoch_us(TIMESTAMP '2007-06-04 00:30:00') // 60000000 AS m0),
shape AS (
  SELECT m - m0 AS i, v - avg(v) OVER () AS v FROM grid, first WHERE unit = 'FXPL01' AND m BETWEEN m0 AND m0 + 59
),
starts AS (
  SELECT DISTINCT p.unit, p.batch_id, g.m
  FROM prod_batch p JOIN grid g ON g.unit = p.unit AND make_timestamp(g.m * 60000000) BETWEEN p.start_date AND p.end_date - INTERVAL 59 MINUTES, first
  WHERE NOT (g.unit = 'FXPL01' AND abs(g.m - m0) < 60) AND (SELECT count(*) FROM shape) = 60
),
runs AS (
  SELECT s.unit, s.batch_id, s.m, count(*) AS k, sqrt(var_pop(g.v - h.v)) AS distance
  FROM starts s, shape h, grid g WHERE g.unit = s.unit AND g.m = s.m + h.i
  GROUP BY ALL
)
SELECT unit, batch_id, make_timestamp(arg_min(m, (distance, m)) * 60000000) AS first_minute, min(distance) AS distance
FROM runs WHERE k = 60 GROUP BY unit, batch_id
