-- uses: all_groups
SELECT horizon, count(forward_return) AS n, avg(sentiment) AS mean_sentiment, avg(forward_return) AS mean_return,
       if(n > 2 AND count(DISTINCT sentiment) > 1 AND count(DISTINCT forward_return) > 1,
          corr(sentiment, forward_return), NULL) AS correlation,
       if(correlation IS NULL, NULL, regr_slope(forward_return, sentiment)) AS slope,
       if(correlation IS NULL, NULL, regr_intercept(forward_return, sentiment)) AS intercept
FROM all_groups
GROUP BY horizon
