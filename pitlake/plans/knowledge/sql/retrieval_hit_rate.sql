-- uses: fused_rankings
SELECT chunk_size, (SELECT count(*) FROM eval_questions WHERE answerable) AS questions, count(best) AS hits,
  round_even(100 * hits / nullif((SELECT count(*) FROM eval_questions WHERE answerable), 0), 0) / 100 AS hit_at_5,
  round_even(100 * sum(best) / nullif(hits, 0), 0) / 100 AS avg_rank_when_hit
FROM unnest([200, 400]) sizes(chunk_size)
LEFT JOIN (
  SELECT chunk_size, question_id, min(place) AS best
  FROM fused_rankings JOIN chunk_articles USING (chunk_id, chunk_size) JOIN eval_questions USING (question_id)
  WHERE NOT filtered AND answerable AND title = expected_title
  GROUP BY ALL
) USING (chunk_size)
GROUP BY chunk_size
