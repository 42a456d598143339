-- uses: gold_fact_results
SELECT constructor_id, season_year, count(DISTINCT race_id) AS races_count,
  count(*) FILTER (position_order = 1) AS wins, count(*) FILTER (position_order <= 3) AS podiums,
  sum(points) AS points_sum
FROM gold_fact_results JOIN silver_races USING (race_id)
GROUP BY ALL
