-- uses: quarantine_results, quarantine_reference_rows, gold_dimensions
-- uses: agg_driver_season, agg_constructor_season, agg_driver_circuit
SELECT 'bronze' AS layer, 'results' AS table_name, count(*) AS row_count FROM result_messages WHERE topic = 'results'
UNION ALL SELECT 'bronze', 'circuits', count(*) FROM raw_circuits
UNION ALL SELECT 'bronze', 'constructors', count(*) FROM raw_constructors
UNION ALL SELECT 'bronze', 'drivers', count(*) FROM raw_drivers
UNION ALL SELECT 'bronze', 'races', count(*) FROM raw_races
UNION ALL SELECT 'silver', 'results', count(*) FROM silver_results
UNION ALL SELECT 'silver', 'circuits', count(*) FROM silver_circuits
UNION ALL SELECT 'silver', 'constructors', count(*) FROM silver_constructors
UNION ALL SELECT 'silver', 'drivers', count(*) FROM driver_history
UNION ALL SELECT 'silver', 'races', count(*) FROM silver_races
UNION ALL SELECT 'quarantine', 'results', count(*) FROM quarantine_results
UNION ALL SELECT 'quarantine', name, (SELECT count(*) FROM quarantine_reference_rows WHERE entity = name)
  FROM unnest(['circuits', 'constructors', 'drivers', 'races']) entities(name)
UNION ALL SELECT 'gold', name, (SELECT count(*) FROM gold_dimensions WHERE table_name = name)
  FROM unnest(['dim_race', 'dim_circuit', 'dim_constructor', 'dim_driver']) dimensions(name)
UNION ALL SELECT 'gold', 'fact_results', count(*) FROM gold_fact_results
UNION ALL SELECT 'gold', 'agg_driver_season', count(*) FROM agg_driver_season
UNION ALL SELECT 'gold', 'agg_constructor_season', count(*) FROM agg_constructor_season
UNION ALL SELECT 'gold', 'agg_driver_circuit', count(*) FROM agg_driver_circuit
