-- uses: search_rankings
SELECT *, (row_number() OVER (PARTITION BY filtered, chunk_size, question_id ORDER BY round(score, 9) DESC, chunk_id))::INT
  AS place
FROM (SELECT filtered, chunk_size, question_id, chunk_id, sum(1 / (60 + place)) AS score FROM search_rankings GROUP BY ALL)
QUALIFY place <= 5
