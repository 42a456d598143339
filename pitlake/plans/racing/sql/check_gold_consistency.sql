-- uses: orphan_fact_keys
SELECT check_name, observed::DOUBLE AS observed, allowed::DOUBLE AS allowed, (observed <= allowed) IS TRUE AS passed
FROM (
  SELECT 'orphan_' || name, (SELECT count(*) FROM orphan_fact_keys WHERE key_column = name), 0
  FROM unnest(['race_id', 'circuit_id', 'constructor_id', 'driver_id']) foreign_keys(name)
  UNION ALL
  SELECT 'one_current_version', count(*), 0
  FROM (SELECT driver_id FROM driver_history GROUP BY 1 HAVING count(*) - count(valid_to) <> 1)
  UNION ALL
  SELECT 'bronze_freshness', (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - floor(epoch(max(sent_at)))) / 86400, 14
  FROM result_messages
  WHERE topic = 'results'
) findings(check_name, observed, allowed)
