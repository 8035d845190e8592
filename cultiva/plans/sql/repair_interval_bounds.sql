WITH r AS (
  SELECT 'batch_info' AS table_name, min(id) AS id, unit, start_date AS s, end_date AS e, batch_id AS label FROM batch_info GROUP BY ALL
  UNION ALL
  SELECT 'batch_phase', min(id), unit, start_date, end_date, batch_phase FROM batch_phase GROUP BY ALL
),
known AS (
  SELECT 'batch_info' AS table_name, unit, unnest([start_date, end_date]) AS instant FROM batch_info
  UNION ALL SELECT 'batch_phase', unit, unnest([start_date, end_date]) FROM batch_info
  UNION ALL SELECT 'batch_phase', unit, unnest([start_date, end_date]) FROM batch_phase
),
nearest AS (
  SELECT r.table_name, r.id, min(instant) FILTER (instant > r.s) AS later, max(instant) FILTER (instant < r.e) AS earlier
  FROM r LEFT JOIN known k ON k.table_name = r.table_name AND k.unit = r.unit GROUP BY ALL
)
SELECT table_name, id, unit,
       CASE WHEN s > e THEN e WHEN s IS NULL THEN earlier ELSE s END AS start_date,
       CASE WHEN s > e THEN s WHEN e IS NULL THEN later ELSE e END AS end_date,
       label,
       CASE WHEN s > e THEN 'swapped' WHEN s IS NOT NULL AND e IS NOT NULL THEN NULL
            WHEN coalesce(s, earlier) IS NULL OR coalesce(e, later) IS NULL THEN 'open' ELSE 'filled' END AS repair
FROM r JOIN nearest USING (table_name, id)
