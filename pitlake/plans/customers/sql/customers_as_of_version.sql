-- uses: effective_changes
SELECT customer_id, first_name, last_name, company_name, email_address, phone, commit_version AS last_version
FROM effective_changes
WHERE commit_version <= 150
QUALIFY commit_version = max(commit_version) OVER (PARTITION BY customer_id) AND change_type <> 'delete'
