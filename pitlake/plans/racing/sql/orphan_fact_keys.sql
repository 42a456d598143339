-- uses: gold_fact_results, gold_dimensions
SELECT key_column, key_value, count(*) AS fact_rows
FROM (
  SELECT unnest(['race_id', 'circuit_id', 'constructor_id', 'driver_id']) AS key_column,
    unnest([race_id, circuit_id, constructor_id, driver_id]) AS key_value
  FROM gold_fact_results
)
ANTI JOIN gold_dimensions ON table_name = 'dim_' || replace(key_column, '_id', '') AND member_id = key_value
GROUP BY ALL
