-- Each result's rows from the newest to the oldest; ties go to the greatest row.
SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY produced_at DESC, race_id DESC, driver_id DESC,
  constructor_id DESC, car_number DESC, grid DESC, finish_position DESC, position_text DESC, position_order DESC,
  points DESC, laps DESC, time_text DESC, time_ms DESC, fastest_lap DESC, fastest_lap_rank DESC,
  fastest_lap_time DESC, fastest_lap_speed DESC, status_id DESC, source_file DESC) AS age
FROM pushed_results
