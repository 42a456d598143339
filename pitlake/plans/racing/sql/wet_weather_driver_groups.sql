-- uses: wet_dry_driver_stats
SELECT driver_code, forename, surname, avg_positions_gained, finishes_percentage,
  CASE
    WHEN avg_positions_gained > 0 AND finishes_percentage >= 90 THEN 'Rainmaster (High Gain, Safe)'
    WHEN avg_positions_gained > 0 THEN 'Gambler (High Gain, High Risk)'
    WHEN avg_positions_gained IS NOT NULL AND finishes_percentage >= 90 THEN 'Cruiser (Low Gain, Safe)'
    ELSE 'Struggler (Low Gain, High Risk)'
  END AS driver_category
FROM wet_dry_driver_stats
WHERE weather_condition = 'Wet'
