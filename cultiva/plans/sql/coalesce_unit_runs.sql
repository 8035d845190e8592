WITH b AS (
  SELECT unit, start_date, end_date FROM batch_info
  WHERE start_date <= end_date AND batch_id IS NOT NULL
    AND batch_id NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                         'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
f AS (
  SELECT *, CASE WHEN max(end_date) OVER (PARTITION BY unit ORDER BY start_date, end_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_date
            THEN 0 ELSE 1 END AS new_run
  FROM b
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY unit ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT unit, min(start_date) AS run_start, max(end_date) AS run_end, count(*) AS n_rows FROM r GROUP BY unit, run
