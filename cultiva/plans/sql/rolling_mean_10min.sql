SELECT unit, sensor, ts, value,
       avg(value) OVER w AS rolling_mean, count(*) OVER w AS n_window
FROM cur
WINDOW w AS (PARTITION BY unit, sensor ORDER BY ts
             RANGE BETWEEN INTERVAL 599999999 MICROSECOND PRECEDING AND CURRENT ROW)
