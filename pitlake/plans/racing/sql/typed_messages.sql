-- uses: message_objects
SELECT topic, msg_partition, msg_offset, sent_at, raw_json, body IS NOT NULL AS well_formed,
  try_cast(regexp_extract(body ->> 'resultId', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS result_id,
  try_cast(regexp_extract(body ->> 'raceId', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS race_id,
  try_cast(regexp_extract(body ->> 'driverId', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS driver_id,
  try_cast(regexp_extract(body ->> 'constructorId', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS constructor_id,
  try_cast(regexp_extract(body ->> 'number', '^ *([+-]?\d+) *$', 1) AS INT) AS car_number,
  try_cast(regexp_extract(body ->> 'grid', '^ *([+-]?\d+) *$', 1) AS INT) AS grid,
  try_cast(regexp_extract(body ->> 'position', '^ *([+-]?\d+) *$', 1) AS INT) AS finish_position,
  body ->> 'positionText' AS position_text,
  try_cast(regexp_extract(body ->> 'positionOrder', '^ *([+-]?\d+) *$', 1) AS INT) AS position_order,
  try_cast(regexp_extract(body ->> 'points', '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS points,
  try_cast(regexp_extract(body ->> 'laps', '^ *([+-]?\d+) *$', 1) AS INT) AS laps,
  body ->> 'time' AS time_text,
  try_cast(regexp_extract(body ->> 'milliseconds', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS time_ms,
  try_cast(regexp_extract(body ->> 'fastestLap', '^ *([+-]?\d+) *$', 1) AS INT) AS fastest_lap,
  try_cast(regexp_extract(body ->> 'rank', '^ *([+-]?\d+) *$', 1) AS INT) AS fastest_lap_rank,
  body ->> 'fastestLapTime' AS fastest_lap_time,
  try_cast(regexp_extract(body ->> 'fastestLapSpeed', '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    AS fastest_lap_speed,
  try_cast(regexp_extract(body ->> 'statusId', '^ *([+-]?\d+) *$', 1) AS INT) AS status_id
FROM message_objects
