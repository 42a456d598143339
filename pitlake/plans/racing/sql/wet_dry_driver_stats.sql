-- uses: latest_pushed_results, race_day_rain, current_drivers
SELECT driver_code, forename, surname, if(precipitation_mm >= 0.1, 'Wet', 'Dry') AS weather_condition,
  round(100 * sum(grid - finish_position) / count(finish_position)) / 100 AS avg_positions_gained,
  round(10000 * count(finish_position) / count(*)) / 100 AS finishes_percentage,
  count(*) AS races_count
FROM latest_pushed_results JOIN race_day_rain USING (race_id) JOIN current_drivers USING (driver_id)
WHERE grid > 0
GROUP BY ALL
HAVING count(*) >= 5
