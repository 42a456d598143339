-- uses: typed_messages, silver_races
SELECT *, list_filter([
    CASE WHEN result_id IS NULL THEN 'valid_result_id' END,
    CASE WHEN race_id IS NULL THEN 'valid_race_id' END,
    CASE WHEN driver_id IS NULL THEN 'valid_driver_id' END,
    CASE WHEN constructor_id IS NULL THEN 'valid_constructor_id' END,
    CASE WHEN grid IS NULL OR grid < 0 THEN 'valid_grid' END,
    CASE WHEN position_order IS NULL THEN 'valid_position_order' END,
    CASE WHEN finish_position < 1 THEN 'valid_position' END,
    CASE WHEN points IS NULL OR points < 0 THEN 'valid_points' END,
    CASE WHEN laps < 0 THEN 'valid_laps' END,
    CASE WHEN fastest_lap_speed <= 0 THEN 'valid_speed' END,
    CASE WHEN known_race IS NULL THEN 'race_exists' END
  ], lambda name: name IS NOT NULL) AS failed_rules
FROM typed_messages
LEFT JOIN (SELECT DISTINCT race_id AS known_race FROM silver_races) ON race_id = known_race
WHERE topic = 'results'
QUALIFY result_id IS NULL
  OR row_number() OVER (PARTITION BY result_id ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1
