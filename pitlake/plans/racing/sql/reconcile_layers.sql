-- uses: layer_counts
WITH totals AS (
  SELECT 'agg_driver_season' AS table_name, sum(points_sum) AS points, sum(wins) AS wins FROM agg_driver_season
  UNION ALL SELECT 'agg_constructor_season', sum(points_sum), sum(wins) FROM agg_constructor_season
  UNION ALL SELECT 'agg_driver_circuit', sum(points_sum), sum(wins) FROM agg_driver_circuit
), entities AS (
  SELECT table_name AS entity, max(row_count) FILTER (layer = 'bronze') AS bronze,
    max(row_count) FILTER (layer = 'silver') AS silver, max(row_count) FILTER (layer = 'quarantine') AS quarantined
  FROM layer_counts
  WHERE layer <> 'gold'
  GROUP BY 1
)
SELECT check_name, table_name, coalesce(seen, 0)::DOUBLE AS observed, coalesce(due, 0)::DOUBLE AS expected,
  if(check_name = 'valid_keys', observed <= expected, abs(observed - expected) <= 0.000001) AS passed
FROM (
  SELECT 'split', entity, if(entity = 'drivers', (SELECT count(*) FROM stream_prepared_drivers), silver) + quarantined,
    if(entity = 'results', (SELECT count(*) FROM result_candidates), bronze)
  FROM entities
  UNION ALL
  SELECT 'valid_keys', entity, silver, with_id
  FROM entities JOIN (
    SELECT 'circuits' AS entity, count(circuit_id) AS with_id FROM typed_circuits
    UNION ALL SELECT 'constructors', count(constructor_id) FROM typed_constructors
    UNION ALL SELECT 'races', count(race_id) FROM typed_races
  ) USING (entity)
  UNION ALL
  SELECT 'gold_rows', table_name, row_count, silver
  FROM layer_counts JOIN entities ON table_name IN ('fact_' || entity, 'dim_' || rtrim(entity, 's'))
  UNION ALL
  SELECT 'points', table_name, points, (SELECT sum(points) FROM gold_fact_results) FROM totals
  UNION ALL
  SELECT 'wins', table_name, wins, (SELECT count(*) FROM gold_fact_results WHERE position_order = 1) FROM totals
) balances(check_name, table_name, seen, due)
