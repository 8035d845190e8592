WITH k AS (
  SELECT unit, batch_id,
         CASE WHEN batch_id IS NULL OR batch_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
                'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'idle'
              WHEN starts_with(batch_id, 'TEST') THEN 'test' ELSE 'production' END AS kind
  FROM batch_info
)
SELECT unit, count(*) FILTER (WHERE kind = 'production') AS n_production, count(*) FILTER (WHERE kind = 'test') AS n_test,
       count(*) FILTER (WHERE kind = 'idle') AS n_idle,
       count(DISTINCT batch_id) FILTER (WHERE kind = 'production') AS n_production_ids
FROM k GROUP BY unit
