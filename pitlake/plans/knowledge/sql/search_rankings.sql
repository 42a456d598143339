-- uses: chunk_terms, question_terms
-- Every question against every chunk, by both methods, with and without the category filter, down to place 50.
WITH postings AS (
  SELECT *, sum(frequency) OVER (PARTITION BY chunk_id) AS length, count(*) OVER (PARTITION BY chunk_size, term) AS holders,
    sum(frequency) OVER (PARTITION BY chunk_size) / chunks AS mean_length
  FROM chunk_terms JOIN (SELECT chunk_size, count(*) AS chunks FROM chunk_articles GROUP BY 1) USING (chunk_size)
), chunk_slots AS (
  SELECT chunk_id, sha256(term)[:2] AS slot, sum(frequency)::DOUBLE AS amount,
    sum(amount * amount) OVER (PARTITION BY chunk_id) AS squares
  FROM chunk_terms
  GROUP BY 1, 2
), question_slots AS (
  SELECT question_id, sha256(term)[:2] AS slot, sum(frequency)::DOUBLE AS amount,
    sum(amount * amount) OVER (PARTITION BY question_id) AS squares
  FROM question_terms
  GROUP BY 1, 2
), scores AS (
  SELECT 'keyword' AS method, question_id, chunk_id,
    sum(ln(1 + (chunks - holders + 0.5) / (holders + 0.5))
      * 2.2 * p.frequency / (p.frequency + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
  FROM question_terms JOIN postings p USING (term)
  GROUP BY ALL
  UNION ALL
  SELECT 'vector', question_id, chunk_id, sum(q.amount * c.amount) / sqrt(max(q.squares) * max(c.squares))
  FROM question_slots q JOIN chunk_slots c USING (slot)
  GROUP BY ALL
)
SELECT method, filtered, chunk_size, question_id, chunk_id, score,
  (row_number() OVER (PARTITION BY method, filtered, chunk_size, question_id ORDER BY round(score, 6) DESC, chunk_id))::INT
    AS place
FROM scores
JOIN eval_questions q USING (question_id)
JOIN chunk_articles c USING (chunk_id)
JOIN unnest([true, false]) modes(filtered) ON NOT filtered OR q.category IS NULL OR q.category = c.category
QUALIFY place <= 50
