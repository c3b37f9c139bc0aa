-- uses: ranked_outcomes
SELECT horizon, count(forward_return) AS n,
       count(*) FILTER (sentiment > 0 AND forward_return > 0) AS true_pos,
       count(*) FILTER (sentiment > 0 AND forward_return <= 0) AS false_pos,
       count(*) FILTER (sentiment <= 0 AND forward_return <= 0) AS true_neg,
       count(*) FILTER (sentiment <= 0 AND forward_return > 0) AS false_neg,
       (true_pos + true_neg) / nullif(n, 0) AS accuracy,
       (avg(sentiment_rank) FILTER (forward_return > 0) - (true_pos + false_neg + 1) / 2)
           / nullif(false_pos + true_neg, 0) AS auc
FROM unnest([1, 2, 5]) AS horizons(horizon) LEFT JOIN ranked_outcomes USING (horizon)
GROUP BY horizon
