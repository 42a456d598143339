SELECT *, (sum(inserts - deletes) OVER (ORDER BY commit_version))::BIGINT AS rows_after
FROM (
  SELECT commit_version, max(committed_at) AS committed_at, count(*) FILTER (change_type = 'insert') AS inserts,
    count(*) FILTER (change_type = 'update_postimage') AS updates, count(*) FILTER (change_type = 'delete') AS deletes
  FROM customer_feed
  GROUP BY 1
)
