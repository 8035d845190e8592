SELECT unit, batch_id, date, max(abs(difference)) AS max_abs_difference
FROM dpairs WHERE sensor_type = 'temp' AND abs(difference) > 1.0
GROUP BY unit, batch_id, date
