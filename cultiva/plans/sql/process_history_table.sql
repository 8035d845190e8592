WITH probe AS (
  SELECT unit, date_trunc('minute', ts + INTERVAL 30 SECOND) AS minute, sensor, avg(value) AS value
  FROM cur WHERE NOT isnan(value) AND value <> -9999 GROUP BY ALL
),
minutes AS (
  SELECT unit, minute,
         avg(value) FILTER (sensor_type = 'temp') AS temp, count(value) FILTER (sensor_type = 'temp') AS n_temp,
         avg(value) FILTER (sensor_type = 'ph') AS ph, count(value) FILTER (sensor_type = 'ph') AS n_ph
  FROM probe LEFT JOIN sensor_map USING (sensor) GROUP BY ALL
),
b AS (
  SELECT m.unit, m.minute, first(i.batch_id ORDER BY i.start_date DESC, i.id) AS batch_id
  FROM minutes m JOIN batch_info i ON i.unit = m.unit AND m.minute BETWEEN i.start_date AND i.end_date GROUP BY ALL
),
p AS (
  SELECT m.unit, m.minute, first(i.batch_phase ORDER BY i.start_date DESC, i.id) AS phase, max(i.start_date) AS phase_start
  FROM minutes m JOIN batch_phase i ON i.unit = m.unit AND m.minute BETWEEN i.start_date AND i.end_date GROUP BY ALL
)
SELECT m.*,
       CASE WHEN b.batch_id NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'NaN', 'nan',
                                    '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN b.batch_id END AS batch_id,
       p.phase, p.phase_start, floor(epoch(m.minute - p.phase_start) / 60)::BIGINT AS phase_minute
FROM minutes m LEFT JOIN b USING (unit, minute) LEFT JOIN p USING (unit, minute)
