WITH p AS (
  SELECT batch_row_id, phase_row_id, sensor, substring(batch_id, 1, 2) AS product,
         CAST(floor((epoch_us(ts) - epoch_us(phase_start)) / 60e6) AS BIGINT) AS offset_min, avg(value) AS v
  FROM rip WHERE NOT isnan(value) AND value <> -9999
  GROUP BY ALL
)
SELECT product, sensor, offset_min, count(*) AS n_batches, avg(v) AS mean_value, stddev_samp(v) AS std_value
FROM p GROUP BY product, sensor, offset_min
