-- uses: scored_tags, daily_closes
SELECT c.ticker, c.day AS trading_day, c.close, (later.close - c.close) / nullif(c.close, 0) AS next_return,
       count(article_id) AS n_articles_7d, round(avg(sentiment), 12) AS mean_sentiment_7d
FROM daily_closes c
LEFT JOIN daily_closes later ON later.ticker = c.ticker AND later.day_no = c.day_no + 1
LEFT JOIN scored_tags t ON t.ticker = c.ticker AND t.day BETWEEN c.day - 7 AND c.day - 1
GROUP BY ALL
