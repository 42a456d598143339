-- uses: message_values, typed_messages
SELECT reasons.*,
  m.* EXCLUDE (topic, msg_partition, msg_offset, sent_at, raw_json, well_formed) REPLACE (
    trim(position_text, ' ') AS position_text,
    nullif(nullif(trim(time_text, ' '), ''), '\N') AS time_text,
    nullif(nullif(trim(fastest_lap_time, ' '), ''), '\N') AS fastest_lap_time)
FROM (
  SELECT msg_partition, msg_offset,
    arg_min(CASE
      WHEN NOT well_formed THEN 'malformed'
      WHEN coalesce(trim(value, ' '), '') IN ('', '\N') THEN CASE WHEN required THEN 'missing:' || field_name END
      WHEN NOT fits THEN 'misfit:' || field_name
    END, field_number) AS skip_reason
  FROM message_values
  WHERE topic = 'results'
  GROUP BY ALL
) reasons
LEFT JOIN (SELECT * FROM typed_messages WHERE topic = 'results') m
  ON m.msg_partition = reasons.msg_partition AND m.msg_offset = CASE WHEN skip_reason IS NULL THEN reasons.msg_offset END
