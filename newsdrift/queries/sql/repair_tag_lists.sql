-- uses: distinct_tags
SELECT id, CASE WHEN changed THEN standard ELSE tickers END AS tickers, changed
FROM (
    SELECT id, tickers, coalesce(string_agg(ticker, ',' ORDER BY ticker), '') AS standard,
           standard <> coalesce(tickers, '') AS changed
    FROM articles LEFT JOIN distinct_tags ON article_id = id
    GROUP BY id, tickers
)
