SELECT * FROM eval_questions WHERE category IS NULL OR category IN ('driver', 'team', 'circuit', 'season', 'general')
