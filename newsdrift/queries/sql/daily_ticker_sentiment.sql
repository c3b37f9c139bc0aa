-- uses: scored_tags
SELECT ticker, day AS news_day, count(*) AS n_articles,
       count(*) FILTER (sentiment > 0) AS n_positive, count(*) FILTER (sentiment < 0) AS n_negative,
       count(DISTINCT source) AS n_sources, round(avg(sentiment), 12) AS mean_sentiment
FROM scored_tags JOIN articles ON id = article_id
GROUP BY ALL
