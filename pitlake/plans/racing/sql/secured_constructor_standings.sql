-- uses: constructor_standings, visible_teams
SELECT * REPLACE (points / nullif(sum(points) OVER (PARTITION BY season_year), 0) AS points_share)
FROM constructor_standings
WHERE constructor_id IN (SELECT constructor_id FROM visible_teams WHERE user_email = 'viewer01@example.org')
