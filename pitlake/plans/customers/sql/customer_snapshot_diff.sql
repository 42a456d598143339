-- uses: customers_as_of_version
WITH older AS (
  SELECT * EXCLUDE (last_version) FROM customers_as_of_version
), newer AS (
  SELECT customer_id, first_name, last_name, company_name, email_address, phone
  FROM effective_changes
  QUALIFY commit_version = max(commit_version) OVER (PARTITION BY customer_id) AND change_type <> 'delete'
)
SELECT *, (SELECT max(commit_version) FROM customer_feed) AS commit_version
FROM (
  SELECT *, if(customer_id IN (SELECT customer_id FROM newer), 'update_preimage', 'delete') AS change_type
  FROM (FROM older EXCEPT FROM newer)
  UNION ALL
  SELECT *, if(customer_id IN (SELECT customer_id FROM older), 'update_postimage', 'insert')
  FROM (FROM newer EXCEPT FROM older)
)
