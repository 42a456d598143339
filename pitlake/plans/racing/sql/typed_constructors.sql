SELECT * REPLACE (try_cast(regexp_extract(constructor_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS constructor_id),
  constructor_id AS raw_id
FROM raw_constructors
