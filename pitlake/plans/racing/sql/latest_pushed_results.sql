-- uses: ranked_pushed_results
SELECT * EXCLUDE (age) FROM ranked_pushed_results WHERE age = 1
