-- uses: silver_results, silver_races
SELECT result_id, race_id, driver_id, constructor_id, circuit_id,
  if(grid = 0, max(grid) OVER (PARTITION BY race_id) + 1, grid) AS grid,
  finish_position, position_order, points, laps, time_ms, fastest_lap_speed
FROM silver_results JOIN silver_races USING (race_id)
