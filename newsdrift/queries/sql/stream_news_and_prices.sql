-- uses: closes_around_articles, build_returns_dataset, score_article_sentiment
SELECT DISTINCT article_id, ticker, scored.published_at, sentiment,
       returns.p0_date, returns.p1_date, p2_date, p5_date, ret_1d, ret_2d, ret_5d,
       CASE
           WHEN ret_5d IS NOT NULL THEN 'complete'
           WHEN ret_1d IS NOT NULL THEN 'partial'
           WHEN outcome = 'zero_base' THEN 'zero_base'
           ELSE 'waiting'
       END AS status
FROM closes_around_articles
JOIN score_article_sentiment AS scored USING (article_id)
LEFT JOIN build_returns_dataset AS returns USING (article_id, ticker)
