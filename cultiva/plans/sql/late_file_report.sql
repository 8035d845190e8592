WITH g AS (
  SELECT source_file, loaded_at, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
  FROM readings GROUP BY source_file, loaded_at
)
SELECT source_file, loaded_at, n_rows, first_ts, last_ts,
       (epoch_us(loaded_at) - epoch_us(last_ts)) / 3.6e9 AS lag_hours,
       (epoch_us(loaded_at) - epoch_us(last_ts)) / 3.6e9 > 24 AS late,
       loaded_at > min(loaded_at) OVER (PARTITION BY source_file) AS reload
FROM g
