SELECT batch_row_id, phase_row_id, unit, batch_id, sensor, ts, value FROM rip
