-- uses: agg_driver_season, current_drivers
SELECT driver_id, season_year, driver_code, forename || ' ' || surname AS driver_name, points_sum AS points, wins,
  podiums, races_count, (rank() OVER (PARTITION BY season_year ORDER BY points_sum DESC, wins DESC))::INT AS standing
FROM agg_driver_season JOIN current_drivers USING (driver_id)
