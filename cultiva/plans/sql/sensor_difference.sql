WITH m AS (
  SELECT * FROM matches WHERE batch_id = 'KAPL010000' AND batch_phase = 'cultivation'
)
SELECT m.batch_row_id AS id, date_trunc('minute', c2.ts + INTERVAL 30 SECOND) AS date,
       c2.value - c1.value AS temp_difference
FROM m
JOIN cur c2 ON c2.unit = m.unit AND c2.sensor = 'temp2' AND c2.ts BETWEEN m.phase_start AND m.phase_end
JOIN cur c1 ON c1.unit = m.unit AND c1.sensor = 'temp1'
 AND date_trunc('minute', c1.ts + INTERVAL 30 SECOND) = date_trunc('minute', c2.ts + INTERVAL 30 SECOND)
ORDER BY date
