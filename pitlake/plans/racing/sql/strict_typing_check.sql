-- uses: message_values
SELECT wanted.field_name, count(value) AS present_values, count(value) FILTER (NOT fits) AS misfit_values,
  min(value) FILTER (NOT fits) AS first_misfit, misfit_values = 0 AS passed
FROM unnest(['resultId', 'raceId', 'driverId', 'constructorId', 'grid', 'position', 'positionOrder', 'points', 'laps',
  'milliseconds', 'fastestLapSpeed']) wanted(field_name)
LEFT JOIN message_values v ON v.field_name = wanted.field_name AND v.topic = 'results'
GROUP BY wanted.field_name
