-- uses: retrieval_hit_rate
SELECT eval_config, hit_at_5,
  round_even(avg(100 * verdicts.correct::INT) FILTER (answerable), 0) / 100 AS correctness,
  round_even(avg(100 * verdicts.relevant::INT) FILTER (answerable), 0) / 100 AS relevance,
  round_even(avg(100 * verdicts.grounded::INT) FILTER (answerable AND eval_config <> 'no_rag'), 0) / 100 AS groundedness,
  round_even(avg(100 * refused) FILTER (NOT answerable), 0) / 100 AS honest_refusals,
  round_even(avg(100 * refused) FILTER (answerable), 0) / 100 AS false_refusals,
  round_even(avg(100 * prompt_tokens::BIGINT), 0) / 100 AS avg_prompt_tokens,
  round_even(avg(latency_ms), 2) AS avg_latency_ms
FROM (SELECT *, regexp_matches(answer, '^I don''t know( based on the available articles)?\.')::INT AS refused FROM qa_log)
JOIN eval_questions USING (question_id)
LEFT JOIN retrieval_hit_rate ON eval_config = 'rag_' || chunk_size
WHERE eval_config IN ('no_rag', 'rag_200', 'rag_400')
GROUP BY ALL
