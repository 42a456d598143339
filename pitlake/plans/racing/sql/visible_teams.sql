-- uses: gold_fact_results
SELECT DISTINCT user_email, teams.constructor_id
FROM access_roles roles
JOIN (SELECT DISTINCT constructor_id FROM gold_fact_results) teams
  ON if(user_role = 'constructor_viewer', roles.constructor_id = teams.constructor_id, user_role IN ('admin', 'analyst'))
