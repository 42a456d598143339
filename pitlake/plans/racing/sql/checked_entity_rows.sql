-- uses: typed_circuits, typed_constructors, typed_drivers, typed_races
SELECT entity, raw_id, label, source_file, list_filter(outcomes, lambda name: name IS NOT NULL) AS failed_rules
FROM (
  SELECT 'circuits', raw_id, circuit_name, source_file, [CASE WHEN circuit_id IS NULL THEN 'valid_circuit_id' END]
  FROM typed_circuits
  UNION ALL
  SELECT 'constructors', raw_id, constructor_name, source_file, [
    CASE WHEN constructor_id IS NULL THEN 'valid_constructor_id' END,
    CASE WHEN constructor_name IS NULL THEN 'valid_name' END]
  FROM typed_constructors
  UNION ALL
  SELECT 'drivers', raw_id, surname, source_file, [CASE WHEN driver_id IS NULL THEN 'valid_driver_id' END]
  FROM typed_drivers
  UNION ALL
  SELECT 'races', raw_id, race_name, source_file, [
    CASE WHEN race_id IS NULL THEN 'valid_race_id' END,
    CASE WHEN circuit_id IS NULL THEN 'valid_circuit_id' END,
    CASE WHEN season_year IS NULL OR season_year NOT BETWEEN 1950 AND 2026 THEN 'valid_year' END,
    CASE WHEN season_round IS NULL OR season_round < 1 THEN 'valid_round' END,
    CASE WHEN race_date IS NULL THEN 'valid_date' END]
  FROM typed_races
) checked(entity, raw_id, label, source_file, outcomes)
