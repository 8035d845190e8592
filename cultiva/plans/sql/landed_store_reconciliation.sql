WITH files AS (
  SELECT file_name, unit, sensor, count(*) AS n_lines, min(ts) AS first_ts, max(ts) AS last_ts FROM coerced GROUP BY ALL
),
compared AS (
  SELECT l.file_name, l.ts IS NULL OR l.value IS NULL AS invalid, l.value, s.value AS stored, s.ts IS NOT NULL AS known
  FROM coerced l LEFT JOIN cur s ON s.unit = l.unit AND s.sensor = l.sensor AND s.ts = l.ts
),
counts AS (
  SELECT file_name,
         count(*) FILTER (invalid) AS n_invalid,
         count(*) FILTER (NOT invalid AND NOT known) AS n_new,
         count(*) FILTER (NOT invalid AND known AND value = stored) AS n_same,
         count(*) FILTER (NOT invalid AND known AND value <> stored) AS n_changed,
         max(abs(value - stored)) FILTER (NOT invalid AND known AND value <> stored AND NOT isnan(value) AND NOT isnan(stored)) AS max_change
  FROM compared GROUP BY file_name
),
missing AS (
  SELECT f.file_name, count(*) AS n
  FROM files f JOIN cur s ON s.unit = f.unit AND s.sensor = f.sensor AND s.ts BETWEEN f.first_ts AND f.last_ts
  WHERE NOT EXISTS (SELECT 1 FROM coerced l WHERE l.file_name = f.file_name AND l.ts = s.ts)
  GROUP BY f.file_name
)
SELECT f.file_name, f.unit, f.sensor, n_lines, n_invalid, n_new, n_same, n_changed, max_change, first_ts, last_ts,
       coalesce(missing.n, 0) AS n_missing
FROM files f JOIN counts USING (file_name) LEFT JOIN missing USING (file_name)
