-- uses: chunk_articles
SELECT chunk_id, chunk_size, term, count(*) AS frequency
FROM (SELECT chunk_id, chunk_size, unnest(regexp_extract_all(lower(chunk_text), '[\pL\pN]+')) AS term FROM chunk_articles)
GROUP BY ALL
