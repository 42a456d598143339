-- uses: typed_messages, message_values
SELECT m.*, r.rescued_data, CASE WHEN NOT m.well_formed THEN m.raw_json END AS corrupt_line
FROM typed_messages m
LEFT JOIN (
  SELECT topic, msg_partition, msg_offset,
    '{' || string_agg('"' || field_name || '":' || to_json(value)::VARCHAR, ',' ORDER BY field_name) || '}' AS rescued_data
  FROM message_values
  WHERE value IS NOT NULL AND NOT fits AND field_name IN ('resultId', 'raceId', 'driverId', 'constructorId', 'grid',
    'position', 'points', 'laps', 'milliseconds', 'statusId')
  GROUP BY ALL
) r USING (topic, msg_partition, msg_offset)
WHERE topic = 'results'
