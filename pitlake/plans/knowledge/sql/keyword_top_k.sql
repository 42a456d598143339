-- uses: search_rankings
SELECT question_id, place, chunk_id, score
FROM search_rankings
WHERE method = 'keyword' AND filtered AND chunk_size = 400 AND place <= 5
