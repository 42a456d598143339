SELECT count(*) AS row_count, count(DISTINCT result_id) AS key_count, row_count - key_count AS surplus_rows,
  (SELECT count(*) FROM (SELECT 1 FROM pushed_results GROUP BY result_id HAVING count(*) > 1)) AS repeated_keys
FROM pushed_results
