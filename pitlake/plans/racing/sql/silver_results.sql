-- uses: result_candidates
SELECT result_id, race_id, driver_id, constructor_id, grid, finish_position, position_order, points, laps, time_ms,
  fastest_lap_speed, sent_at
FROM result_candidates
WHERE len(failed_rules) = 0
