-- Every scored article once for each of its distinct tags.
-- uses: distinct_tags, score_article_sentiment
SELECT distinct_tags.*, title, sentiment FROM distinct_tags JOIN score_article_sentiment USING (article_id)
