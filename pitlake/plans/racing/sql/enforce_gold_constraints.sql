-- uses: gold_dimensions, agg_driver_season, agg_constructor_season, agg_driver_circuit
SELECT *, violating_rows = 0 AS written
FROM (
  SELECT 'fact_results', count(*), count(*) FILTER (
    list_count([result_id, race_id, driver_id, constructor_id, circuit_id, points]) < 6
    OR grid < 1 OR finish_position < 1 OR points < 0 OR laps < 0)
  FROM gold_fact_results
  UNION ALL
  SELECT 'dim_race', count(*),
    count(*) FILTER (race_id IS NULL OR coalesce(season_year, 0) < 1950 OR coalesce(season_round, 0) < 1)
  FROM silver_races
  UNION ALL
  SELECT 'dim_circuit', count(*), count(*) FILTER (circuit_id IS NULL OR abs(lat) > 90 OR abs(lng) > 180)
  FROM silver_circuits
  UNION ALL
  SELECT 'dim_constructor', count(*), count(*) FILTER (constructor_id IS NULL OR constructor_name IS NULL)
  FROM silver_constructors
  UNION ALL
  SELECT 'dim_driver', count(*), count(*) FILTER (driver_id IS NULL OR valid_from IS NULL) FROM driver_history
  UNION ALL
  SELECT 'agg_driver_season', count(*),
    count(*) FILTER (wins > races_count OR podiums < wins OR points_sum < 0 OR podiums > races_count)
  FROM agg_driver_season
  UNION ALL
  SELECT 'agg_constructor_season', count(*), count(*) FILTER (wins > races_count OR podiums < wins OR points_sum < 0)
  FROM agg_constructor_season
  UNION ALL
  SELECT 'agg_driver_circuit', count(*), count(*) FILTER (wins > races_count OR podiums < wins) FROM agg_driver_circuit
) outcomes(table_name, row_count, violating_rows)
