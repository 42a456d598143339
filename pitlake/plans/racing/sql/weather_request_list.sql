-- uses: silver_races, silver_circuits
SELECT DISTINCT race_id, race_date, circuit_id, lat, lng
FROM silver_races
JOIN (
  SELECT circuit_id, lat, lng
  FROM silver_circuits
  QUALIFY row_number() OVER (
    PARTITION BY circuit_id ORDER BY ingested_at DESC, lat DESC NULLS LAST, lng DESC NULLS LAST) = 1
) USING (circuit_id)
WHERE season_year >= 2022
