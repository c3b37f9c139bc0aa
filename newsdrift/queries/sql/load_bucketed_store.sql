-- uses: unseen_articles, stream_load_prices
SELECT 'articles' AS store_name, url AS row_key, published_at AS time, title, NULL::DOUBLE AS close
FROM unseen_articles
WHERE input = 'entries'
UNION ALL
SELECT 'prices', ticker, date, NULL, close FROM stream_load_prices
