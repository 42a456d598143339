SELECT question_id, term, count(*) AS frequency
FROM (SELECT question_id, unnest(regexp_extract_all(lower(question), '[\pL\pN]+')) AS term FROM eval_questions)
GROUP BY ALL
