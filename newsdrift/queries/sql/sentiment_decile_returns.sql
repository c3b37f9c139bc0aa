-- uses: outcomes
SELECT horizon, decile::INT AS decile, count(*) AS n, min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment,
       avg(forward_return) AS mean_return, avg((forward_return > 0)::INT) AS share_up
FROM (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY horizon ORDER BY sentiment) - 1)
                  // count(*) OVER (PARTITION BY horizon) AS decile
    FROM outcomes
)
GROUP BY ALL
