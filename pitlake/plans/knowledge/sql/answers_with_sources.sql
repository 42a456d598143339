-- uses: chunk_articles
SELECT request_id, coalesce(sources, 0)::INT AS source_count,
  CASE WHEN sources IS NULL OR answer IN ('I don''t know.', 'I don''t know based on the available articles.') THEN answer
    ELSE answer || E'\n\nSources:' || listing END AS display_text
FROM qa_log
LEFT JOIN (
  SELECT request_id, count(*) AS sources,
    string_agg(E'\n- ' || title || ' § ' || section || ' (' || url || ')', '' ORDER BY first_cited) AS listing
  FROM (
    SELECT request_id, title, section, url, min(cited) AS first_cited
    FROM (
      SELECT request_id, unnest(retrieved_chunk_ids) AS chunk_id, generate_subscripts(retrieved_chunk_ids, 1) AS cited
      FROM qa_log
    )
    JOIN chunk_articles USING (chunk_id)
    GROUP BY ALL
  )
  GROUP BY 1
) USING (request_id)
