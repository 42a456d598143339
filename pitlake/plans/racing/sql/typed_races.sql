SELECT * REPLACE (
    try_cast(regexp_extract(race_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS race_id,
    try_cast(regexp_extract(season_year, '^ *([+-]?\d+) *$', 1) AS INT) AS season_year,
    try_cast(regexp_extract(season_round, '^ *([+-]?\d+) *$', 1) AS INT) AS season_round,
    try_cast(regexp_extract(circuit_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS circuit_id,
    try_cast(regexp_extract(race_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS race_date,
    nullif(regexp_extract(start_time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '') AS start_time),
  race_id AS raw_id
FROM raw_races
