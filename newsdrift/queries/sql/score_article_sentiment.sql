-- uses: article_words
SELECT scorable_articles.*, coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0.0 AS sentiment
FROM scorable_articles
LEFT JOIN (SELECT article_id, sum(valence) AS s FROM article_words JOIN lexicon USING (token) GROUP BY ALL)
    USING (article_id)
