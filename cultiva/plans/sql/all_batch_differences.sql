SELECT t.unit, t.batch_id, t.date, t.difference AS temp_difference, p.difference AS ph_difference
FROM dpairs t JOIN dpairs p
  ON t.sensor_type = 'temp' AND p.sensor_type = 'ph'
 AND t.unit = p.unit AND t.batch_id = p.batch_id AND t.date = p.date
