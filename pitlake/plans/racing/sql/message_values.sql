-- uses: message_objects
-- One row per message and payload field, with the value's text and whether it fits the field's type.
SELECT topic, msg_partition, msg_offset, body IS NOT NULL AS well_formed, field_number, field_name, required,
  json_extract_string(body, '$.' || field_name) AS value,
  CASE field_type
    WHEN 'int' THEN try_cast(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS INT) IS NOT NULL
    WHEN 'bigint' THEN try_cast(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS BIGINT) IS NOT NULL
    WHEN 'double' THEN isfinite(try_cast(regexp_extract(value, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE)) IS TRUE
    ELSE true
  END AS fits
FROM message_objects, (VALUES
  (1, 'resultId', 'bigint', true), (2, 'raceId', 'bigint', true), (3, 'driverId', 'bigint', true),
  (4, 'constructorId', 'bigint', true), (5, 'number', 'int', false), (6, 'grid', 'int', true),
  (7, 'position', 'int', false), (8, 'positionText', 'text', true), (9, 'positionOrder', 'int', true),
  (10, 'points', 'double', true), (11, 'laps', 'int', true), (12, 'time', 'text', false),
  (13, 'milliseconds', 'bigint', false), (14, 'fastestLap', 'int', false), (15, 'rank', 'int', false),
  (16, 'fastestLapTime', 'text', false), (17, 'fastestLapSpeed', 'double', false), (18, 'statusId', 'int', true)
) fields(field_number, field_name, field_type, required)
