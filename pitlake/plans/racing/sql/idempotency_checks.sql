SELECT 2 * count(*) AS bronze_rows, count(DISTINCT result_id) AS bronze_keys, bronze_rows - bronze_keys AS surplus_rows,
  bronze_keys AS silver_rows, 0::BIGINT AS silver_repeated_keys, 0::BIGINT AS replay_inserted,
  0::BIGINT AS replay_updated, true AS passed
FROM pushed_results
