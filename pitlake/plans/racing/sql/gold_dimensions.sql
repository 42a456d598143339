-- uses: silver_races, silver_circuits, silver_constructors, driver_history
SELECT 'dim_driver' AS table_name, driver_id AS member_id, surname AS label, valid_from, valid_to,
  (valid_to IS NULL)::INT AS is_current
FROM driver_history
UNION ALL SELECT 'dim_race', race_id, race_name, NULL, NULL, NULL FROM silver_races
UNION ALL SELECT 'dim_circuit', circuit_id, circuit_name, NULL, NULL, NULL FROM silver_circuits
UNION ALL SELECT 'dim_constructor', constructor_id, constructor_name, NULL, NULL, NULL FROM silver_constructors
