-- uses: typed_races
SELECT * EXCLUDE (raw_id)
FROM typed_races
WHERE race_id IS NOT NULL AND circuit_id IS NOT NULL AND race_date IS NOT NULL
  AND season_year BETWEEN 1950 AND 2026 AND season_round >= 1
