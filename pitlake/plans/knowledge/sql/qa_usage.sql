SELECT use_retrieval, count(*) AS requests, round(avg(prompt_tokens)) AS avg_prompt_tokens,
  round(avg(completion_tokens)) AS avg_completion_tokens, round(avg(latency_ms)) AS avg_latency_ms
FROM qa_log
GROUP BY 1
