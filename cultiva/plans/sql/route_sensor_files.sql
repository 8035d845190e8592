WITH f AS (
  SELECT DISTINCT file_name, unit, kind, regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''), '[^_]*$', 0) AS suffix
  FROM lines
)
SELECT f.file_name, f.unit, f.suffix, m.sensor, m.sensor IS NOT NULL AS routed
FROM f LEFT JOIN sensor_map m ON m.file_suffix = f.suffix
WHERE f.kind NOT IN ('batch_info', 'batch_phase')
