-- uses: build_returns_dataset, score_article_sentiment
SELECT build_returns_dataset.*, sentiment
FROM build_returns_dataset JOIN score_article_sentiment USING (article_id)
WHERE ret_1d IS NOT NULL
