-- uses: agg_constructor_season, silver_constructors
SELECT (row_number() OVER (ORDER BY wins DESC, points DESC, constructor_id))::INT AS place, *
FROM (
  SELECT constructor_id, constructor_name, count(*) AS seasons, sum(wins)::BIGINT AS wins,
    sum(podiums)::BIGINT AS podiums, sum(points_sum) AS points
  FROM agg_constructor_season
  JOIN (SELECT constructor_id, min(constructor_name) AS constructor_name FROM silver_constructors GROUP BY 1)
    USING (constructor_id)
  GROUP BY 1, 2
)
QUALIFY place <= 10
