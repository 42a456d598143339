SELECT *
FROM article_fetches
WHERE page_id IS NOT NULL AND title IS NOT NULL AND url IS NOT NULL AND revision_id IS NOT NULL AND page_text <> ''
