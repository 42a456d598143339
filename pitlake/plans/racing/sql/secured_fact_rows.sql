-- uses: visible_teams
SELECT user_email, result_id, race_id, driver_id, constructor_id, position_order, points
FROM gold_fact_results JOIN visible_teams USING (constructor_id)
WHERE user_email IN ('analyst01@example.org', 'viewer01@example.org', 'guest01@example.org', 'nobody@example.org')
