-- The articles that each of the two inputs would insert on its own.
-- uses: candidate_articles
SELECT * EXCLUDE (turn, n_turns) FROM candidate_articles ANTI JOIN articles USING (url) WHERE turn = 1
