-- uses: gold_fact_results, silver_circuits, current_drivers
SELECT driver_code, driver_name, country, circuit_name, count(*) AS races_count, avg(grid) AS avg_grid,
  avg(position_order) AS avg_finish
FROM gold_fact_results JOIN silver_circuits USING (circuit_id) JOIN current_drivers USING (driver_id)
GROUP BY ALL
HAVING count(*) >= 5
