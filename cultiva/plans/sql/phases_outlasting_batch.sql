SELECT batch_row_id, phase_row_id, unit, batch_id, batch_phase,
       (epoch_us(phase_end) - epoch_us(batch_end)) // 1000000 AS overrun_seconds
FROM matches WHERE phase_end > batch_end
