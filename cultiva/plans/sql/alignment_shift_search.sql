WITH mapped AS (SELECT DISTINCT unit, ts, sensor_type, channel FROM cur JOIN sensor_map USING (sensor)),
second AS (
  SELECT DISTINCT r.unit, r.batch_id, m.sensor_type, r.ts AS ts_2 FROM rip r JOIN sensor_map m USING (sensor) WHERE m.channel = 2
),
pairs AS (
  SELECT s.unit, s.batch_id, s.sensor_type, s.ts_2, max(f.ts) AS ts_1
  FROM second s JOIN mapped f
    ON f.unit = s.unit AND f.sensor_type = s.sensor_type AND f.channel = 1 AND f.ts <= s.ts_2 AND f.ts >= s.ts_2 - INTERVAL 60 SECONDS
  GROUP BY ALL
),
tried AS (
  SELECT unit, batch_id, sensor_type, shift::INT AS shift, count(*) AS n_pairs,
         count(*) FILTER (date_trunc('minute', ts_1 + to_seconds(shift)) <> date_trunc('minute', ts_2 + to_seconds(shift))) AS n_split
  FROM pairs, range(60) t(shift)
  GROUP BY ALL
)
SELECT unit, batch_id, sensor_type, any_value(n_pairs) AS n_pairs, max(n_split) FILTER (shift = 30) AS n_split_30,
       arg_min(shift, n_split * 60 + shift) AS best_shift, min(n_split) AS n_split_best
FROM tried GROUP BY unit, batch_id, sensor_type
