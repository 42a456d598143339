-- uses: effective_changes
SELECT customer_id, first_name, last_name, company_name, email_address, committed_at AS valid_from,
  NULL::TIMESTAMPTZ AS valid_to, 0::BIGINT AS last_version
FROM effective_changes
WHERE commit_version <= 0
QUALIFY commit_version = max(commit_version) OVER (PARTITION BY customer_id) AND change_type <> 'delete'
