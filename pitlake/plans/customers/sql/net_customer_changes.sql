-- uses: effective_changes
SELECT *
FROM effective_changes
WHERE commit_version > 100
QUALIFY commit_version = max(commit_version) OVER (PARTITION BY customer_id)
