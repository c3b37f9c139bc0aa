-- uses: ranked_outcomes
SELECT horizon, count(forward_return) AS n,
       if(n > 2, nullif(corr(sentiment_rank, return_rank), 'NaN'), NULL) AS rank_correlation
FROM unnest([1, 2, 5]) AS horizons(horizon) LEFT JOIN ranked_outcomes USING (horizon)
GROUP BY horizon
