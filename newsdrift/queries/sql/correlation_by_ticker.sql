-- uses: outcomes
SELECT ticker, horizon, count(forward_return) AS n,
       if(n > 2 AND count(DISTINCT sentiment) > 1 AND count(DISTINCT forward_return) > 1,
          round(corr(sentiment, forward_return), 12), NULL) AS correlation,
       if(correlation IS NULL, NULL, round(regr_slope(forward_return, sentiment), 12)) AS slope
FROM (SELECT DISTINCT ticker, unnest([1, 2, 5]) AS horizon FROM build_model_dataset)
LEFT JOIN outcomes USING (ticker, horizon)
GROUP BY ticker, horizon
