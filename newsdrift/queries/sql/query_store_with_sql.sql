-- uses: articles_after_entries, prices_after_downloads, listed_tags, score_article_sentiment
WITH known AS (
    SELECT url, sentiment, id IN (SELECT article_id FROM listed_tags SEMI JOIN prices_after_downloads USING (ticker))
               AS is_priced
    FROM articles LEFT JOIN score_article_sentiment ON article_id = id
)
SELECT source, count(*) AS n_articles, row_number() OVER (ORDER BY count(*) DESC, source)::INT AS place,
       max(published_at) AS last_published, count(*) FILTER (tickers <> '') AS n_tagged,
       count(*) FILTER (is_priced) AS n_priced, count(*) FILTER (sentiment < 0) AS n_negative,
       count(*) FILTER (sentiment = 0) AS n_neutral, count(*) FILTER (sentiment > 0) AS n_positive
FROM articles_after_entries LEFT JOIN known USING (url)
GROUP BY source
