-- uses: outcomes
SELECT horizon, floor(round(sentiment * 10, 9))::INT AS sentiment_cell,
       greatest(-50, least(50, floor(round(forward_return * 100, 9))))::INT AS return_cell, count(*) AS n
FROM outcomes
GROUP BY ALL
