-- The outcomes with the mean ranks of their sentiment and return within their horizon.
-- uses: outcomes
SELECT *,
       (rank() OVER by_sentiment + count(*) OVER by_sentiment) / 2 AS sentiment_rank,
       (rank() OVER by_return + count(*) OVER by_return) / 2 AS return_rank
FROM outcomes
WINDOW by_sentiment AS (PARTITION BY horizon ORDER BY sentiment),
       by_return AS (PARTITION BY horizon ORDER BY forward_return)
