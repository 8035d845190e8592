WITH f AS (
  SELECT l.file_name, any_value(l.unit) AS unit, any_value(l.kind) AS kind, count(*) AS n_lines
  FROM lines l GROUP BY l.file_name
),
h AS (
  SELECT file_name,
         CASE WHEN kind IN (SELECT file_suffix FROM sensor_map) THEN list_contains(header, 'timestamp') AND list_contains(header, 'value')
              WHEN kind = 'batch_info' THEN list_contains(header, 'StartDate') AND list_contains(header, 'EndDate') AND list_contains(header, 'BatchID')
              WHEN kind = 'batch_phase' THEN list_contains(header, 'StartDate') AND list_contains(header, 'EndDate') AND list_contains(header, 'BatchPhase')
              ELSE false END AS ok
  FROM hdr
)
SELECT unit, kind, count(*) AS n_files, sum(n_lines) AS n_lines, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_rejected_files
FROM f LEFT JOIN h USING (file_name) GROUP BY unit, kind
