SELECT question_id, q.question,
  arg_max(answer, (requested_at, request_id)) FILTER (eval_config = 'no_rag') AS no_rag,
  arg_max(answer, (requested_at, request_id)) FILTER (eval_config = 'rag_200') AS rag_200,
  arg_max(answer, (requested_at, request_id)) FILTER (eval_config = 'rag_400') AS rag_400
FROM qa_log JOIN eval_questions q USING (question_id)
WHERE eval_config IN ('no_rag', 'rag_200', 'rag_400')
GROUP BY ALL
