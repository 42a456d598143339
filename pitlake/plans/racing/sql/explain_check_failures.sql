-- uses: gold_fact_results, result_candidates, gold_dimensions, agg_driver_season
WITH results AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, result_id) AS with_id,
    count(*) OVER (PARTITION BY table_name, driver_id, race_id) AS with_driver_and_race
  FROM (
    SELECT 'fact_results' AS table_name, result_id, race_id, driver_id, constructor_id, circuit_id, grid, points
    FROM gold_fact_results
    UNION ALL
    SELECT 'quarantine_results', result_id, race_id, driver_id, constructor_id, 0, grid, points
    FROM result_candidates
    WHERE len(failed_rules) > 0
  )
), failures(table_name, row_id, failure) AS (
  SELECT table_name, result_id, unnest([
    CASE WHEN result_id IS NULL THEN ['not_null', 'result_id', ' is null'] END,
    CASE WHEN race_id IS NULL THEN ['not_null', 'race_id', ' is null'] END,
    CASE WHEN driver_id IS NULL THEN ['not_null', 'driver_id', ' is null'] END,
    CASE WHEN constructor_id IS NULL THEN ['not_null', 'constructor_id', ' is null'] END,
    CASE WHEN circuit_id IS NULL THEN ['not_null', 'circuit_id', ' is null'] END,
    CASE WHEN grid IS NULL THEN ['not_null', 'grid', ' is null'] END,
    CASE WHEN points IS NULL THEN ['not_null', 'points', ' is null'] END,
    CASE WHEN with_id > 1 AND result_id IS NOT NULL THEN ['unique_result', 'result_id', ' is not unique'] END,
    CASE WHEN with_driver_and_race > 1 AND driver_id IS NOT NULL AND race_id IS NOT NULL
      THEN ['unique_driver_race', 'driver_id, race_id', ' is not unique'] END,
    CASE WHEN grid < 1 THEN ['grid_min', 'grid', ' is below 1'] END,
    CASE WHEN points < 0 THEN ['points_min', 'points', ' is below 0'] END])
  FROM results
  UNION ALL
  SELECT table_name, member_id, if(table_name = 'dim_driver', ['unique_version', 'driver_id, valid_from', ' is not unique'],
    ['unique_id', table_name[5:] || '_id', ' is not unique'])
  FROM gold_dimensions
  QUALIFY count(*) OVER (PARTITION BY table_name, member_id, valid_from) > 1
  UNION ALL SELECT 'dim_circuit', circuit_id, ['latitude', 'lat', ' is out of range'] FROM silver_circuits WHERE abs(lat) > 90
  UNION ALL SELECT 'dim_circuit', circuit_id, ['longitude', 'lng', ' is out of range'] FROM silver_circuits WHERE abs(lng) > 180
  UNION ALL
  SELECT 'agg_driver_season', driver_id, ['wins_not_above_races', 'wins, races_count'] FROM agg_driver_season WHERE wins > races_count
)
SELECT table_name, row_id, failure[1] AS check_name, if(check_name IN ('latitude', 'longitude'), 'warn', 'error') AS severity,
  failure[2] AS column_name, coalesce(column_name || failure[3], 'wins exceed races_count') AS message
FROM failures
WHERE failure IS NOT NULL
