-- uses: ranked_pushed_results
-- Each delivery's winning row per result, with what merging it does.
WITH RECURSIVE winners AS (
  SELECT * EXCLUDE (age), row_number() OVER (PARTITION BY result_id ORDER BY source_file) AS step,
    sha256('{' || concat_ws(',', '"race_id":' || race_id, '"driver_id":' || driver_id,
      '"constructor_id":' || constructor_id, '"car_number":' || car_number, '"grid":' || grid,
      '"finish_position":' || finish_position, '"position_text":' || to_json(position_text)::VARCHAR,
      '"position_order":' || position_order, '"points":' || points, '"laps":' || laps,
      '"time_text":' || to_json(time_text)::VARCHAR, '"time_ms":' || time_ms, '"fastest_lap":' || fastest_lap,
      '"fastest_lap_rank":' || fastest_lap_rank, '"fastest_lap_time":' || to_json(fastest_lap_time)::VARCHAR,
      '"fastest_lap_speed":' || fastest_lap_speed, '"status_id":' || status_id) || '}') AS row_hash
  FROM (SELECT * FROM ranked_pushed_results QUALIFY age = min(age) OVER (PARTITION BY result_id, source_file))
), merged AS (
  SELECT result_id, step, 'inserted' AS action, produced_at AS held_at, row_hash AS held_hash FROM winners WHERE step = 1
  UNION ALL
  SELECT result_id, w.step,
    CASE WHEN produced_at <= held_at THEN 'stale' WHEN row_hash = held_hash THEN 'unchanged' ELSE 'updated' END AS done,
    if(done = 'updated', produced_at, held_at), if(done = 'updated', row_hash, held_hash)
  FROM merged m JOIN winners w USING (result_id)
  WHERE w.step = m.step + 1
)
SELECT winners.*, action FROM winners JOIN merged USING (result_id, step)
