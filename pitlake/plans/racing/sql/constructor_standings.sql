-- uses: agg_constructor_season, silver_constructors
SELECT constructor_id, season_year, constructor_name, races_count, wins, podiums, points_sum AS points,
  points_sum / nullif(sum(points_sum) OVER (PARTITION BY season_year), 0) AS points_share
FROM agg_constructor_season JOIN silver_constructors USING (constructor_id)
