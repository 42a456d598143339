SELECT result_id, produced_at, json_object(
    'resultId', result_id::VARCHAR, 'raceId', race_id::VARCHAR, 'driverId', driver_id::VARCHAR,
    'constructorId', constructor_id::VARCHAR, 'number', car_number::VARCHAR, 'grid', grid::VARCHAR,
    'position', finish_position::VARCHAR, 'positionText', nullif(nullif(position_text, ''), '\N'),
    'positionOrder', position_order::VARCHAR, 'points', points::VARCHAR, 'laps', laps::VARCHAR,
    'time', nullif(nullif(time_text, ''), '\N'), 'milliseconds', time_ms::VARCHAR, 'fastestLap', fastest_lap::VARCHAR,
    'rank', fastest_lap_rank::VARCHAR, 'fastestLapTime', nullif(nullif(fastest_lap_time, ''), '\N'),
    'fastestLapSpeed', fastest_lap_speed::VARCHAR, 'statusId', status_id::VARCHAR,
    'event_timestamp', strftime(make_timestamp(epoch_us(produced_at)), '%Y-%m-%dT%H:%M:%SZ'))::VARCHAR AS payload
FROM pushed_results
