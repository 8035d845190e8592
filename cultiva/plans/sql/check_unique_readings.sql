SELECT unit, sensor, ts, count(*) AS n_rows, count(DISTINCT value) AS n_values, count(DISTINCT loaded_at) AS n_loads
FROM readings GROUP BY unit, sensor, ts HAVING count(*) > 1
