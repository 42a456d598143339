-- uses: agg_driver_circuit, silver_circuits, current_drivers
SELECT driver_id, circuit_id, driver_code, driver_name, circuit_ref, circuit_name, country, locality, lat, lng, alt,
  races_count, wins, podiums, points_sum AS points, grid_position_sum, position_order_sum
FROM agg_driver_circuit JOIN silver_circuits USING (circuit_id) JOIN current_drivers USING (driver_id)
