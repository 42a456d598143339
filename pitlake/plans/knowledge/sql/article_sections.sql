-- uses: clean_article_text
WITH lines AS (
  SELECT page_id, line_number, line, regexp_replace(line, '[\t-\r\x{85}\pZ]+$', '') AS bare,
    least(6, len(regexp_extract(bare, '^=*')), len(regexp_extract(bare, '=*$')), (len(bare) - 1) // 2) AS level
  FROM (
    SELECT page_id, unnest(string_split(clean_text, chr(10))) AS line,
      generate_subscripts(string_split(clean_text, chr(10)), 1) AS line_number
    FROM clean_article_text
  )
), headings AS (
  SELECT page_id, line_number, level,
    regexp_replace(bare[level + 1 : len(bare) - level], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name
  FROM lines
  WHERE level >= 2
), spans AS (
  SELECT h.*, min(later.line_number) AS closed_at
  FROM headings h
  LEFT JOIN headings later ON later.page_id = h.page_id AND later.line_number > h.line_number AND later.level <= h.level
  GROUP BY ALL
), bodies AS (
  SELECT page_id, opened_at,
    regexp_replace(string_agg(line, chr(10) ORDER BY line_number), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS body
  FROM (SELECT *, max(if(level >= 2, line_number, 0)) OVER (PARTITION BY page_id ORDER BY line_number) AS opened_at FROM lines)
  WHERE level < 2
  GROUP BY ALL
)
SELECT b.page_id, (row_number() OVER (PARTITION BY b.page_id ORDER BY opened_at) - 1)::INT AS section_index,
  coalesce(string_agg(name, ' > ' ORDER BY line_number), 'Introduction') AS section, body
FROM bodies b
LEFT JOIN spans s ON s.page_id = b.page_id AND opened_at >= line_number AND opened_at < coalesce(closed_at, opened_at + 1)
WHERE body <> ''
GROUP BY b.page_id, opened_at, body
HAVING count(*) FILTER (lower(name) IN ('references', 'external links', 'see also', 'notes', 'further reading',
  'bibliography', 'sources', 'citations', 'footnotes', 'notes and references')) = 0
