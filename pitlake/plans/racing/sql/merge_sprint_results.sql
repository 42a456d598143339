-- uses: typed_messages
SELECT result_id, race_id, driver_id, constructor_id, grid, finish_position, points, laps,
  nullif(time_text, '\N') AS time_text, time_ms, status_id, sent_at
FROM (
  SELECT *
  FROM typed_messages
  WHERE topic = 'sprint_results'
  QUALIFY row_number() OVER (PARTITION BY result_id, sent_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1
)
WHERE points >= 0 AND result_id IS NOT NULL AND race_id IS NOT NULL AND driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY sent_at DESC) = 1
