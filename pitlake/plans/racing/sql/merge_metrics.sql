-- uses: merge_steps
SELECT source_file, source_rows, count(*) AS source_keys,
  count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
  count(*) FILTER (action = 'unchanged') AS unchanged, count(*) FILTER (action = 'stale') AS stale
FROM merge_steps JOIN (SELECT source_file, count(*) AS source_rows FROM pushed_results GROUP BY ALL) USING (source_file)
GROUP BY ALL
