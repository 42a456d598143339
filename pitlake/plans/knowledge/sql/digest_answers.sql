-- uses: build_prompts
-- The logged requests under the digest stand-in, without their ids and latencies.
SELECT question_id, use_retrieval, question, category AS category_filter,
  if(use_retrieval, 'chunk_index', NULL) AS index_name, chunk_ids AS retrieved_chunk_ids,
  coalesce('Answer ' || sha256(prompt), 'I don''t know based on the available articles.') AS answer,
  'stand_in' AS model_name,
  coalesce(round(len(regexp_extract_all(prompt, '[^\t-\r\x{85}\pZ]+')) / 0.75), 0)::INT AS prompt_tokens,
  if(prompt IS NULL, 0, 3) AS completion_tokens
FROM build_prompts JOIN eval_questions USING (question_id)
