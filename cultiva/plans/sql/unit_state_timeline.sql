WITH v AS (
  SELECT *,
         CASE WHEN batch_id IS NULL OR batch_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
                'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'idle'
              WHEN starts_with(batch_id, 'TEST') THEN 'test' ELSE 'production' END AS kind
  FROM batch_info WHERE start_date <= end_date
),
idle AS (
  SELECT unit, start_date AS start, end_date AS "end", 'idle' AS state, 'idle' AS kind, id AS batch_row_id,
         NULL::BIGINT AS phase_row_id, batch_id
  FROM v WHERE kind = 'idle'
),
ph AS (
  SELECT v.unit, greatest(p.start_date, v.start_date) AS start, least(p.end_date, v.end_date) AS "end",
         p.batch_phase AS state, v.kind, v.id AS batch_row_id, p.id AS phase_row_id, v.batch_id
  FROM v JOIN batch_phase p ON p.unit = v.unit AND p.start_date BETWEEN v.start_date AND v.end_date
  WHERE v.kind <> 'idle' AND p.start_date <= p.end_date
)
SELECT *, (epoch_us("end") - epoch_us(start)) / 1e6 AS seconds FROM idle
UNION ALL
SELECT *, (epoch_us("end") - epoch_us(start)) / 1e6 FROM ph WHERE "end" > start
