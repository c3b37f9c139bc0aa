-- uses: outcomes
SELECT * EXCLUDE (published_at) FROM outcomes
