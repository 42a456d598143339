-- uses: sentence_units
-- Units are intervals on their section's token axis. A chunk is all units that end within chunk_size of its start.
WITH RECURSIVE units AS (
  SELECT *, sum(tokens) OVER (PARTITION BY page_id, section_index, chunk_size ORDER BY unit_index) AS ends,
    ends - tokens AS starts
  FROM sentence_units
), chunk_starts AS (
  SELECT page_id, section_index, chunk_size, starts FROM units WHERE unit_index = 0
  UNION ALL
  SELECT page_id, section_index, chunk_size, min(carried.starts)
  FROM chunk_starts chunk
  JOIN units overflow USING (page_id, section_index, chunk_size)
  JOIN units carried USING (page_id, section_index, chunk_size)
  WHERE overflow.starts <= chunk.starts + chunk_size AND overflow.ends > chunk.starts + chunk_size
    AND carried.starts >= greatest(overflow.starts - if(chunk_size = 200, 30, 60), overflow.ends - chunk_size)
  GROUP BY ALL
), packed AS (
  SELECT page_id, section_index, chunk_size, string_agg(unit_text, ' ' ORDER BY unit_index) AS words,
    (row_number() OVER (PARTITION BY page_id, chunk_size ORDER BY section_index, chunk.starts) - 1)::INT AS chunk_index
  FROM chunk_starts chunk JOIN units USING (page_id, section_index, chunk_size)
  WHERE units.starts >= chunk.starts AND units.ends <= chunk.starts + chunk_size
  GROUP BY page_id, section_index, chunk_size, chunk.starts
)
SELECT printf('%d_%d_%04d', page_id, chunk_size, chunk_index) AS chunk_id, chunk_size, page_id, title, category, section,
  chunk_index, title || ' > ' || section || ': ' || words AS chunk_text,
  round(len(regexp_extract_all(chunk_text, '[^\t-\r\x{85}\pZ]+')) / 0.75)::INT AS token_count, url, revision_id
FROM packed JOIN article_sections USING (page_id, section_index) JOIN clean_article_text USING (page_id)
