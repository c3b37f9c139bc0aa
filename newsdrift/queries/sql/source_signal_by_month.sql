-- uses: build_model_dataset
SELECT source, coalesce(month, 'all') AS news_month, count(*) AS n, round(avg(sentiment), 12) AS mean_sentiment,
       if(n > 2 AND count(DISTINCT sentiment) > 1 AND count(DISTINCT ret_1d) > 1,
          round(corr(sentiment, ret_1d), 12), NULL) AS correlation,
       avg((sign(sentiment) = sign(ret_1d))::INT) FILTER (sentiment <> 0 AND ret_1d <> 0) AS hit_rate
FROM build_model_dataset
JOIN (SELECT id, source, strftime(published_at, '%Y-%m') AS month FROM articles) ON id = article_id
GROUP BY source, ROLLUP (month)
