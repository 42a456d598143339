-- uses: silver_races, silver_circuits
SELECT race_id, if(defaulted, 0, round(list_avg(readings), 6)) AS precipitation_mm, defaulted
FROM (
  SELECT race_id, http_status,
    list_transform(
      json_extract(if(json_valid(reply_json), reply_json, NULL), '$.hourly.precipitation[*]')[13:19],
      lambda reading: try_cast(reading::VARCHAR AS DOUBLE)) AS readings,
    (http_status = 200 AND len(readings) > 0 AND list_count(readings) = len(readings)) IS NOT TRUE AS defaulted
  FROM weather_replies
  QUALIFY reply_id = max(reply_id) OVER (PARTITION BY race_id)
)
WHERE coalesce(http_status, 200) = 200
  AND race_id IN (SELECT race_id FROM silver_races JOIN silver_circuits USING (circuit_id) WHERE season_year >= 2022)
