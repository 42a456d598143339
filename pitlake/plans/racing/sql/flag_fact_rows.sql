-- uses: gold_fact_results
SELECT result_id, race_id, driver_id, list_filter(outcomes, lambda name: name IS NOT NULL) AS errors,
  list_count(outcomes) = 0 AS is_valid
FROM (
  SELECT *, [
    CASE WHEN list_count([result_id, race_id, driver_id, constructor_id, circuit_id, grid, points]) < 7 THEN 'not_null' END,
    CASE WHEN count(*) OVER (PARTITION BY result_id) > 1 THEN 'unique_result' END,
    CASE WHEN count(*) OVER (PARTITION BY driver_id, race_id) > 1 THEN 'unique_driver_race' END,
    CASE WHEN grid < 1 THEN 'grid_min' END,
    CASE WHEN points < 0 THEN 'points_min' END] AS outcomes
  FROM gold_fact_results
)
