SELECT conv_id, turn, message
FROM (SELECT DISTINCT conv_id FROM conversations)
LEFT JOIN (
  SELECT conv_id, turn, regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS message
  FROM conversations
  WHERE role = 'user' AND message <> ''
  QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, message DESC) = 1
) USING (conv_id)
