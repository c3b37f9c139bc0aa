-- uses: ticker_mentions
SELECT id, old_tickers, CASE WHEN changed THEN mentioned ELSE old_tickers END AS tickers, changed
FROM (
    SELECT id, tickers AS old_tickers, coalesce(string_agg(ticker, ',' ORDER BY ticker), '') AS mentioned,
           mentioned <> coalesce(tickers, '') AS changed
    FROM articles LEFT JOIN ticker_mentions ON article_id = id
    GROUP BY id, tickers
)
