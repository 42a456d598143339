-- uses: article_sections
WITH sentences AS (
  SELECT page_id, section_index, generate_subscripts(parts, 1) AS sentence_number,
    regexp_extract_all(unnest(parts), '[^\t-\r\x{85}\pZ]+') AS words
  FROM (
    SELECT page_id, section_index,
      string_split(regexp_replace(body, '([.!?])[\t-\r\x{85}\pZ]+([A-Z0-9"''(])', '\1' || chr(10) || '\2', 'g'), chr(10))
        AS parts
    FROM article_sections
  )
), pieces AS (
  SELECT *, unnest(range(0, len(words), max_words)) AS skipped
  FROM sentences, (VALUES (200, 150), (400, 300)) sizes(chunk_size, max_words)
)
SELECT page_id, section_index, chunk_size,
  (row_number() OVER (PARTITION BY page_id, section_index, chunk_size ORDER BY sentence_number, skipped) - 1)::INT
    AS unit_index,
  array_to_string(words[skipped + 1 : skipped + max_words], ' ') AS unit_text,
  round(least(max_words, len(words) - skipped) / 0.75)::INT AS tokens
FROM pieces
