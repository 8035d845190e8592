SELECT unit, sensor, count(*) AS n, count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE value = -9999.0) AS n_fault,
       (count(*) FILTER (WHERE isnan(value)) + count(*) FILTER (WHERE value = -9999.0)) / count(*) AS share_bad
FROM cur GROUP BY unit, sensor
