SELECT batch_row_id, unit, batch_id, phase_row_id, batch_phase, phase_start, phase_end,
       phase_end - phase_start AS phase_duration
FROM matches
