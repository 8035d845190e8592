SELECT unit, sensor, max(ts) AS ts, arg_max(value, ts) AS value, arg_max(source_file, ts) AS source_file,
       arg_max(loaded_at, ts) AS loaded_at
FROM cur GROUP BY unit, sensor
