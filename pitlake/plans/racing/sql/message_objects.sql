-- Each message with its text, and that text as JSON if it is a well-formed object.
SELECT topic, msg_partition, msg_offset, sent_at, decode(payload) AS raw_json,
  (CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{') THEN raw_json END)::JSON AS body
FROM result_messages
