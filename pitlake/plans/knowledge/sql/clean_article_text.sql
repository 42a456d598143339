-- uses: found_fetches
-- [\t-\r\x{85}\pZ] is Unicode white space.
SELECT *, round(len(regexp_extract_all(clean_text, '[^\t-\r\x{85}\pZ]+')) / 0.75)::INT AS token_count
FROM (
  SELECT page_id, revision_id, title, category, url,
    replace(page_text, chr(13) || chr(10), chr(10))
      .regexp_replace('[ \t\x{a0}]+', ' ', 'g')
      .regexp_replace(' ?\n ?', chr(10), 'g')
      .regexp_replace('\n\n\n+', chr(10) || chr(10), 'g')
      .regexp_replace('^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS clean_text
  FROM found_fetches
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_id DESC, fetch_id) = 1
)
