-- uses: found_fetches
SELECT fetch_id, fetch_run, requested_title, page_id,
  CASE WHEN kept_fetch_id IS NULL THEN 'missing' WHEN kept_fetch_id = fetch_id THEN 'kept' ELSE 'duplicate' END AS outcome,
  kept_fetch_id
FROM article_fetches
LEFT JOIN (SELECT fetch_id, min(fetch_id) OVER (PARTITION BY fetch_run, page_id) AS kept_fetch_id FROM found_fetches)
  USING (fetch_id)
