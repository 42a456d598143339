-- The one change that counts per customer and version.
SELECT *
FROM customer_feed
WHERE change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY row_number() OVER (PARTITION BY customer_id, commit_version ORDER BY change_type DESC) = 1
