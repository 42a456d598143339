-- uses: checked_entity_rows, result_candidates, typed_circuits
SELECT rules.entity, rule_name, 'drop' AS action, count(failed_rules) AS checked_rows,
  count(*) FILTER (list_contains(failed_rules, rule_name)) AS failed_rows
FROM (
  SELECT entity, unnest(names) AS rule_name
  FROM (VALUES
    ('results', ['valid_result_id', 'valid_race_id', 'valid_driver_id', 'valid_constructor_id', 'valid_grid',
      'valid_position_order', 'valid_position', 'valid_points', 'valid_laps', 'valid_speed', 'race_exists']),
    ('circuits', ['valid_circuit_id']),
    ('constructors', ['valid_constructor_id', 'valid_name']),
    ('drivers', ['valid_driver_id']),
    ('races', ['valid_race_id', 'valid_circuit_id', 'valid_year', 'valid_round', 'valid_date'])
  ) declared(entity, names)
) rules
LEFT JOIN (
  SELECT entity, failed_rules FROM checked_entity_rows
  UNION ALL
  SELECT 'results', failed_rules FROM result_candidates
) checked ON rules.entity = checked.entity
GROUP BY ALL
UNION ALL
SELECT 'circuits', 'valid_coordinates', 'warn', count(*),
  count(*) - count(*) FILTER (lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)
FROM typed_circuits
