-- uses: hybrid_retrieve
SELECT question_id, true AS use_retrieval, 'Context:' || chr(10) || context || repeat(chr(10), 2) || 'Question: ' || question
  AS prompt, coalesce(chunk_ids, []) AS chunk_ids, coalesce(sources, []) AS sources
FROM accepted_questions
LEFT JOIN (
  SELECT question_id, list(chunk_id ORDER BY place) AS chunk_ids,
    string_agg('[' || place || '] ' || title || ' at ' || section || chr(10) || chunk_text, E'\n\n' ORDER BY place) AS context,
    list(title || ' § ' || section || ' (' || url || ')' ORDER BY place) FILTER (is_first) AS sources
  FROM (SELECT *, place = min(place) OVER (PARTITION BY question_id, title, section, url) AS is_first FROM hybrid_retrieve)
  JOIN (SELECT chunk_id, chunk_text FROM chunk_articles) USING (chunk_id)
  GROUP BY 1
) USING (question_id)
UNION ALL
SELECT question_id, false, question, [], [] FROM eval_questions
