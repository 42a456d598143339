-- uses: effective_changes
SELECT customer_id, first_name, last_name, company_name, email_address,
  committed_at + to_seconds(sign(load_number)) AS valid_from,
  lead(committed_at) OVER (PARTITION BY customer_id ORDER BY load_number) AS valid_to
FROM (
  SELECT *
  FROM (
    SELECT *, (commit_version > 0)::INT + (commit_version > 100)::INT + (commit_version > 200)::INT AS load_number,
      CASE WHEN change_type <> 'delete' THEN [first_name, last_name, company_name, email_address] END AS state
    FROM effective_changes
    QUALIFY commit_version = max(commit_version) OVER (PARTITION BY customer_id, load_number)
  )
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY load_number)
)
QUALIFY change_type <> 'delete'
