-- uses: flag_fact_rows, gold_dimensions, agg_driver_season
SELECT table_name, check_name, if(check_name IN ('latitude', 'longitude'), 'warn', 'error') AS severity,
  failures::BIGINT AS failures, failures = 0 AS passed
FROM (
  SELECT 'fact_results', name, (SELECT count(*) FROM flag_fact_rows WHERE list_contains(errors, name))
  FROM unnest(['not_null', 'unique_result', 'unique_driver_race', 'grid_min', 'points_min']) checks(name)
  UNION ALL
  SELECT name, if(name = 'dim_driver', 'unique_version', 'unique_id'), (
    SELECT coalesce(sum(copies), 0)
    FROM (SELECT table_name, count(*) AS copies FROM gold_dimensions GROUP BY table_name, member_id, valid_from)
    WHERE table_name = name AND copies > 1)
  FROM unnest(['dim_race', 'dim_circuit', 'dim_constructor', 'dim_driver']) dimensions(name)
  UNION ALL
  SELECT name, 'not_empty', (name NOT IN (SELECT table_name FROM gold_dimensions))::INT
  FROM unnest(['dim_race', 'dim_circuit', 'dim_constructor', 'dim_driver']) dimensions(name)
  UNION ALL SELECT 'fact_results', 'not_empty', (count(*) = 0)::INT FROM flag_fact_rows
  UNION ALL SELECT 'agg_driver_season', 'not_empty', (count(*) = 0)::INT FROM agg_driver_season
  UNION ALL SELECT 'agg_driver_season', 'wins_not_above_races', count(*) FROM agg_driver_season WHERE wins > races_count
  UNION ALL SELECT 'dim_driver', 'current_flag', count(*) FROM gold_dimensions WHERE is_current NOT IN (0, 1)
  UNION ALL SELECT 'dim_circuit', 'latitude', count(*) FROM silver_circuits WHERE abs(lat) > 90
  UNION ALL SELECT 'dim_circuit', 'longitude', count(*) FROM silver_circuits WHERE abs(lng) > 180
  UNION ALL SELECT 'dim_constructor', 'not_null', count(*) FROM silver_constructors WHERE constructor_name IS NULL
) outcomes(table_name, check_name, failures)
