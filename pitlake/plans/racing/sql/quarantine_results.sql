-- uses: result_candidates
SELECT msg_partition, msg_offset, result_id, race_id, raw_json, failed_rules
FROM result_candidates
WHERE len(failed_rules) > 0
