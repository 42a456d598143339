-- uses: gold_fact_results
SELECT driver_id, fact.circuit_id, count(DISTINCT race_id) AS races_count,
  count(*) FILTER (position_order = 1) AS wins, count(*) FILTER (position_order <= 3) AS podiums,
  sum(points) AS points_sum, sum(grid)::BIGINT AS grid_position_sum, sum(position_order)::BIGINT AS position_order_sum
FROM gold_fact_results fact JOIN silver_races USING (race_id)
GROUP BY ALL
