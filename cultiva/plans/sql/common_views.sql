cur AS (
  SELECT unit, sensor, ts, arg_max(value, loaded_at) AS value,
         arg_max(source_file, loaded_at) AS source_file, max(loaded_at) AS loaded_at
  FROM readings GROUP BY unit, sensor, ts
),
prod_batch AS (
  SELECT * FROM batch_info
  WHERE batch_id IS NOT NULL
    AND batch_id NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                         'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
    AND NOT starts_with(batch_id, 'TEST')
),
matches AS (
  SELECT b.id AS batch_row_id, b.unit, b.batch_id, b.start_date AS batch_start, b.end_date AS batch_end,
         p.id AS phase_row_id, p.batch_phase, p.start_date AS phase_start, p.end_date AS phase_end
  FROM batch_info b JOIN batch_phase p
    ON b.unit = p.unit AND p.start_date BETWEEN b.start_date AND b.end_date
),
pc AS (
  SELECT m.* FROM matches m
  WHERE m.batch_phase = 'cultivation' AND m.batch_row_id IN (SELECT id FROM prod_batch)
),
rip AS (
  SELECT pc.batch_row_id, pc.phase_row_id, pc.unit, pc.batch_id, pc.phase_start, pc.phase_end,
         c.sensor, c.ts, c.value
  FROM pc JOIN cur c ON c.unit = pc.unit AND c.ts BETWEEN pc.phase_start AND pc.phase_end
),
typed AS (
  SELECT c.*,
         CASE WHEN sensor IN ('temp1', 'temp2') THEN 'temp' ELSE 'ph' END AS sensor_type,
         CASE WHEN sensor IN ('temp1', 'ph1') THEN 1 ELSE 2 END AS channel
  FROM cur c WHERE sensor IN ('temp1', 'temp2', 'ph1', 'ph2')
),
dpairs AS (
  SELECT r.batch_row_id, r.phase_row_id, r.unit, r.batch_id, t1.sensor_type,
         date_trunc('minute', r.ts + INTERVAL 30 SECOND) AS date, t1.ts AS ts_1, r.ts AS ts_2,
         t1.value AS value_1, r.value AS value_2,
         CASE WHEN isnan(r.value) OR isnan(t1.value) THEN 'NaN'::DOUBLE ELSE r.value - t1.value END AS difference
  FROM rip r JOIN typed t1
    ON t1.unit = r.unit AND t1.channel = 1
   AND t1.sensor_type = CASE r.sensor WHEN 'temp2' THEN 'temp' ELSE 'ph' END
   AND date_trunc('minute', t1.ts + INTERVAL 30 SECOND) = date_trunc('minute', r.ts + INTERVAL 30 SECOND)
  WHERE r.sensor IN ('temp2', 'ph2')
),
lines AS (
  SELECT file_name, line_no, received_at, line, regexp_replace(line, '\r$', '') AS clean,
         split_part(file_name, '_', 1) AS unit,
         regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''), '^[^_]*_[^_]*_(.*)$', 1) AS kind
  FROM landed_lines
),
hdr AS (SELECT file_name, unit, kind, string_split(clean, chr(9)) AS header FROM lines WHERE line_no = 1),
body AS (SELECT file_name, line_no, received_at, line, string_split(clean, chr(9)) AS fields FROM lines WHERE line_no > 1 AND clean <> ''),
sensor_lines AS (
  SELECT b.file_name, h.unit, h.kind, b.line_no, b.received_at, b.line,
         b.fields[list_position(h.header, 'timestamp')] AS "timestamp",
         b.fields[list_position(h.header, 'value')] AS value
  FROM body b JOIN hdr h USING (file_name)
  WHERE h.kind IN (SELECT file_suffix FROM sensor_map)
    AND list_contains(h.header, 'timestamp') AND list_contains(h.header, 'value')
),
coerced AS (
  SELECT s.file_name, s.line_no, s.unit, m.sensor, s.received_at, s.line,
         CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts,
         CASE WHEN s.value IS NULL OR s.value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
                'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'NaN'::DOUBLE
              WHEN regexp_matches(s.value, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(s.value AS DOUBLE) END AS value
  FROM sensor_lines s
  JOIN sensor_map m ON m.file_suffix = regexp_extract(regexp_replace(s.file_name, '\.[^.]*$', ''), '[^_]*$', 0)
),
