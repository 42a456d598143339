SELECT * REPLACE (
    try_cast(regexp_extract(driver_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS driver_id,
    try_cast(regexp_extract(driver_number, '^ *([+-]?\d+) *$', 1) AS INT) AS driver_number,
    try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d$') AS DATE) AS dob),
  driver_id AS raw_id
FROM raw_drivers
