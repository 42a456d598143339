-- uses: fused_rankings, accepted_questions
SELECT question_id, place, chunk_id, score, title, category, section, url
FROM fused_rankings JOIN chunk_articles USING (chunk_id, chunk_size)
WHERE filtered AND chunk_size = 400 AND question_id IN (SELECT question_id FROM accepted_questions)
