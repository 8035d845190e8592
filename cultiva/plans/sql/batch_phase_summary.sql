WITH b AS (SELECT * FROM batch_info WHERE start_date <= end_date),
per AS (
  SELECT batch_row_id,
         sum(epoch_us(phase_end) - epoch_us(phase_start)) FILTER (WHERE batch_phase = 'preperation' AND phase_start <= phase_end) // 1000000 AS p,
         sum(epoch_us(phase_end) - epoch_us(phase_start)) FILTER (WHERE batch_phase = 'cultivation' AND phase_start <= phase_end) // 1000000 AS c,
         count(*) AS k
  FROM matches GROUP BY batch_row_id
)
SELECT b.id, b.unit, b.batch_id,
       CASE WHEN b.batch_id IS NULL OR b.batch_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
              'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'idle'
            WHEN starts_with(b.batch_id, 'TEST') THEN 'test' ELSE 'production' END AS kind,
       (epoch_us(b.end_date) - epoch_us(b.start_date)) // 1000000 AS batch_seconds,
       coalesce(p, 0) AS prep_seconds, coalesce(c, 0) AS cult_seconds, coalesce(k, 0) AS n_phases
FROM b LEFT JOIN per ON per.batch_row_id = b.id
