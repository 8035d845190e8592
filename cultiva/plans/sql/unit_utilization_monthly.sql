WITH b AS (
  SELECT DISTINCT unit, start_date, end_date, batch_id FROM batch_info WHERE start_date < end_date
),
m AS (
  SELECT b.*, unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date), INTERVAL 1 MONTH)) AS m0
  FROM b
),
p AS (
  SELECT unit, CAST(m0 AS DATE) AS month, batch_id,
         greatest(start_date, m0) AS ps, least(end_date, m0 + INTERVAL 1 MONTH) AS pe
  FROM m
)
SELECT unit, month,
       CASE WHEN batch_id IS NULL OR batch_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
              'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'idle'
            WHEN starts_with(batch_id, 'TEST') THEN 'test' ELSE 'production' END AS kind,
       sum((epoch_us(pe) - epoch_us(ps)) / 3.6e9) AS hours
FROM p WHERE pe > ps GROUP BY ALL
