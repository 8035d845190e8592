SELECT unit, sensor, ts, value, source_file, loaded_at FROM cur
