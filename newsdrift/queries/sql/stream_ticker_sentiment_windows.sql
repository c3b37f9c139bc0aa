-- uses: scored_tags
SELECT ticker, day + to_hours(6 * (hour(published_at) // 6 - steps_back)) AS window_start, count(*) AS n_articles,
       count(*) FILTER (sentiment > 0) AS n_positive, count(*) FILTER (sentiment < 0) AS n_negative,
       round(avg(sentiment), 12) AS mean_sentiment
FROM scored_tags, range(4) AS windows(steps_back)
GROUP BY ALL
