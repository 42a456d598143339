-- uses: visible_teams, agg_constructor_season
SELECT user_email, coalesce(sum(facts), 0)::BIGINT AS fact_rows, count(constructor_id) AS constructors,
  coalesce(sum(seasons), 0)::BIGINT AS season_rows, sees_birthdates
FROM (
  SELECT user_email, bool_or(user_role IS NOT DISTINCT FROM 'admin') AS sees_birthdates
  FROM access_roles
  WHERE user_email IS NOT NULL
  GROUP BY 1
)
LEFT JOIN visible_teams USING (user_email)
LEFT JOIN (SELECT constructor_id, count(*) AS facts FROM gold_fact_results GROUP BY 1) USING (constructor_id)
LEFT JOIN (SELECT constructor_id, count(*) AS seasons FROM agg_constructor_season GROUP BY 1) USING (constructor_id)
GROUP BY user_email, sees_birthdates
