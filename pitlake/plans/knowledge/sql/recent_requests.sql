SELECT (row_number() OVER (ORDER BY requested_at DESC, request_id))::INT AS place, request_id, requested_at, question,
  category_filter, use_retrieval, len(retrieved_chunk_ids)::INT AS chunks, answer[:120] AS answer_preview, latency_ms
FROM qa_log
QUALIFY place <= 10
