-- uses: gold_fact_results, silver_circuits, silver_constructors, current_drivers
SELECT result_id, driver_id, season_year, season_round, race_name, race_date, driver_code, driver_name,
  constructor_name, fact.circuit_id, circuit_name, country, grid, position_order, points,
  (position_order = 1)::INT AS is_win, (position_order <= 3)::INT AS is_podium,
  grid - position_order AS positions_gained,
  sum(points) OVER (PARTITION BY driver_id, season_year ORDER BY season_round) AS cumulative_points
FROM gold_fact_results fact
JOIN silver_circuits USING (circuit_id)
JOIN silver_constructors USING (constructor_id)
JOIN current_drivers USING (driver_id)
JOIN silver_races USING (race_id)
