SELECT * REPLACE (
    try_cast(regexp_extract(circuit_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS circuit_id,
    try_cast(regexp_extract(lat, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS lat,
    try_cast(regexp_extract(lng, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS lng,
    try_cast(regexp_extract(alt, '^ *([+-]?\d+) *$', 1) AS INT) AS alt),
  circuit_id AS raw_id
FROM raw_circuits
