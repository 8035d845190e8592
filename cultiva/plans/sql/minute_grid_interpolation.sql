WITH c AS (SELECT unit, sensor, ts, epoch_us(ts) AS us, value FROM cur WHERE NOT isnan(value)),
n AS (
  SELECT *, lead(us) OVER w AS next_us, lead(value) OVER w AS next_value
  FROM c WINDOW w AS (PARTITION BY unit, sensor ORDER BY ts)
),
g AS (
  SELECT unit, sensor, us, value, next_us, next_value,
         unnest(generate_series(
           (us + 59999999) // 60000000,
           CASE WHEN next_us IS NULL THEN
                  CASE WHEN us % 60000000 = 0 THEN us // 60000000 ELSE (us + 59999999) // 60000000 - 1 END
                ELSE (next_us + 59999999) // 60000000 - 1 END)) AS m
  FROM n
)
SELECT unit, sensor, make_timestamp(m * 60000000) AS minute,
       CASE WHEN m * 60000000 = us THEN value
            WHEN next_us - us <= 600000000
              THEN value + (next_value - value) * ((m * 60000000 - us) / 1e6) / ((next_us - us) / 1e6)
       END AS value
FROM g
